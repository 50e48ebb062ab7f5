"""Preparing text, pages, vectors and chats as training data for language models.

Each module holds one operator from DataFrames to a DataFrame; ``jobs`` runs
them over a folder of Parquet tables. Nothing else in the library imports this
package.
"""
