import random

import pytest


@pytest.fixture(scope="session")
def made_up_texts():
    """Texts of made-up words: some alone, some with a shared passage, some copied exactly or nearly."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9))) for _ in range(900)]
    write = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n)).capitalize() + ".\n"
    passage, long = write(60), write(300)
    words = long.split(" ")
    near = " ".join(words[:150] + ["changed"] + words[151:])
    return [None, "", "  \n", "Word", "two words", long, long, near, write(40) + passage, passage + write(30), write(80) + passage + write(5),
            write(4000), "ha " * 400, "ñandú größer. " * 12, write(100), "%" * 300]


@pytest.fixture(scope="session")
def made_up_docs(spark, made_up_texts):
    """The texts with ids, a repeated row, and columns named like those the operators make themselves."""
    rows = [(k, text, f"s{k}", k) for k, text in enumerate(made_up_texts)] + [(5, made_up_texts[5], "s5", 5)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, found string, bucket int").repartition(3)
