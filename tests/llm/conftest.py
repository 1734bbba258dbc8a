import os

import pytest

from claimflow.llm.jobs import tokenizer_definition

# Made up for the tests, like all texts here: prose in two languages and odd rows.
EN = "The quick brown fox jumps over the lazy dog while the sun is shining on the old river bank and nobody is there to see it happen."
DE = "Der schnelle braune Fuchs springt über den faulen Hund, während die Sonne auf das alte Ufer scheint und niemand es sieht."


@pytest.fixture(scope="session")
def definition() -> str:
    return tokenizer_definition(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, blanks, repeated rows and ids, a long text, and columns that results also use."""
    shared = "This very long notice line is found in all documents of the site.\n"
    texts = [
        None, "", "  \n\t", EN, EN, DE, f"{EN} 1", shared + EN, shared + DE, shared.upper() + "x", " " + shared + "y\ny", shared,
        "naïve 😀 " * 3000, "1234 5678", EN * 40, "<|endoftext|> a  <|endoftext|>", "\x00\x01 can't  won't\n\n\n",
    ]
    rows = [(i, t, "de" if t and DE in t else "en", "a", -1, "kept", 1) for i, t in enumerate(texts)]
    rows += [rows[3], (4, DE, "de", None, None, None, None), (None, EN, None, "b", 0, "x", 0), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, kinds string, n_lines int"
    ).repartition(3)
