"""Small tables the tests build."""

from __future__ import annotations

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Made-up odd texts: missing, empty, blank, one word, accents, separators other than the usual.
ODD_TEXTS = [None, "", " \n\t ", "word", "\n\n", "a b", "éé ÉÉ éé x", "a\x1cb c\x0bd\x0ce\rf", "x" * 3000, "\U0001f600 \U0001f600"]


def documents(spark, texts, first_id=0):
    """A documents table with the given texts."""
    rows = [(first_id + i, t, "en", "web", len(t) if t is not None else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)
