"""Operators for building language-model training data with Spark.

Each module holds one operator and the query that applies it to a folder of tables:
neighbour search and near-duplicate search over embeddings, toxicity scoring, similarity
joins and repeated passages over documents, main-text extraction from web pages, token
packing, token files, subword encoding and language-model scoring.
"""
