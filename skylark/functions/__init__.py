"""Column expressions shared by the jobs; each takes and returns ``pyspark.sql.Column``."""

from skylark.functions.splitting import split_on_spaces, split_on_whitespace
from skylark.functions.tokens import ascii_tokens, clean_tokens, remove_words, wordpunct_tokens

__all__ = [
    "split_on_spaces",
    "split_on_whitespace",
    "ascii_tokens",
    "wordpunct_tokens",
    "clean_tokens",
    "remove_words",
]
