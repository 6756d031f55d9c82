import os
import random

import pytest

SCHEMA = """doc_id long, text string, lang string, source string, n_chars long,
key long, text_key long, bucket long, part int, spans string, row string, target int, set_key long"""


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


def _texts():
    """Made-up texts: near and exact copies, shared passages, empty, null, very long and odd ones."""
    words = random.Random(5)
    pool = ["".join(words.choice("abcdeéß") for _ in range(words.randint(1, 9))) for _ in range(300)]

    def prose(n):
        return " ".join(words.choice(pool) for _ in range(n))

    shared, base = prose(120), prose(90)
    near = base.split()
    near[40] = "other"
    texts = [
        None, None, "", "", " \n\t ", "one", "One", "two words", prose(60) + shared + prose(50), shared, prose(80) + "\n" + shared,
        base, base, " ".join(near), base.upper(), "ab " * 3000, "ab " * 2000, prose(20000), "é" * 900, "é" * 901,
        "it's  we'LL\n\n x's!'s 12 <|endoftext|>   \U0001f600 ", "Licensed under the Apache License, Version 2.0.",
        "GNU General\nPublic License, or the MIT license; mit licensed, CC-BY, cc by cc by",
    ]
    return texts + [prose(words.randint(3, 200)) for _ in range(25)]


@pytest.fixture(scope="session")
def odd_rows():
    """(doc_id, text) with nulls, repeated rows and gaps between the ids, in no order."""
    rows = [(7 * i + 3, t) for i, t in enumerate(_texts())]
    rows += [rows[8], rows[8], rows[5]]
    random.Random(1).shuffle(rows)
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows with other columns, some with names that the operators use themselves."""
    full = [(i, t, None, "a", None, 1, 2, 3, 4, "x", "y", 5, 6) for i, t in odd_rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def null_id_docs(spark):
    text = "the same words again and again " * 30
    return spark.createDataFrame([(None, text), (None, None), (4, text), (5, "")], "doc_id long, text string")
