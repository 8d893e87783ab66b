"""Jobs and queries of the warehouse, written as DataFrame plans.

ingest       rating documents to typed rating lines; line quarantine; copy counts
movies       movie records to typed movies; JSON quarantine; budget and age rules
credits      cast and director rows from credits
staging      common movie ids and the five staged tables (the staging job)
star         dimensions, bridges, fact, rejects; the load job, reconciliation, audits
questions    the four questions and their per-group tables
browse       movie overview, browse requests, filter option lists, labels
catalogue    analytics over the flat rating catalogue; building rating documents
approx       approximate distinct counts, quantiles and heavy hitters
answers      answers as JSON and answers stored until the star changes
exchange     JSON-lines and CSV round trips
recommend    ALS recommendations and held-out prediction quality
text         genres predicted from overview text
similarity   movies with similar keyword sets (MinHash banding)
graph        connected components and PageRank of the collaboration graph
deliveries   later deliveries added to a loaded warehouse
corrections  corrected and withdrawn movie records in a loaded warehouse
fair_ratings movie ratings corrected for harsh and generous raters
erasure      users erased from the documents and a warehouse
reports      best movies and yearly trends by genre, ratings by crew job
search       full-text search of movies in a stored index
arrival      how late ratings arrive
"""
