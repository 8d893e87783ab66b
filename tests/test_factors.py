"""The best unknown items of a block equal those of all products."""

import numpy as np

from reelstar.operators.factors import block_best, pair_scores


def test_block_best_equals_all_products():
    random = np.random.default_rng(3)
    users, items = random.normal(size=(700, 6)).astype(np.float32), random.normal(size=(3000, 6)).astype(np.float32)
    items *= random.gamma(1.0, size=(3000, 1)).astype(np.float32)
    users[5], items[40] = 0, items[41]
    ids = random.permutation(9000)[:3000]
    owner, place = np.divmod(np.sort(random.permutation(700 * 3000)[:60000]), 3000)
    longest = np.argsort(-np.linalg.norm(items, axis=1))[:300]
    found = {}
    for block in (longest, np.setdiff1d(np.arange(3000), longest)):
        user, item, score = block_best(users, owner, ids[place], (ids[longest], items[longest]), ids[block], items[block], 4)
        for u, i, s in zip(user, ids[block][item], score):
            found.setdefault(int(u), []).append((-s, int(i)))
        if block is not longest:
            assert len(user) < 700 * 4  # items that can't be among the best are left out
    scores = pair_scores(np.repeat(users, 3000, axis=0), np.tile(items, (700, 1))).reshape(700, 3000)
    assert np.allclose(scores, users.astype(np.float64) @ items.T.astype(np.float64), atol=1e-4)
    scores[owner, place] = -np.inf
    for u in range(700):
        best = np.lexsort((ids, -scores[u]))[:4]
        got = sorted(found[u])[:4]
        assert got == [(-scores[u, i], ids[i]) for i in best]
