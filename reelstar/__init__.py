"""reelstar: a movie-ratings star-schema warehouse built on Spark DataFrames.

The package parses semi-structured rating documents and movie/credit records
holding JSON text, cleans and derives attributes, loads a star schema
(dimensions, many-to-many bridges and a ratings fact), reconciles it with its
sources and answers analytical questions and browse requests over it.

Layout:
  sources/    readers and writers with declared schemas
  functions/  column expressions (parsing, flags, labels)
  operators/  reusable DataFrame operators (sequence ids, latest-per-key, components)
  plans/      the staging job, the star-schema job, questions, browse, analytics
  streaming/  Structured Streaming jobs over arriving documents and ratings
"""

__version__ = "0.1.0"
