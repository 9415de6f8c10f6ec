"""Small document tables that the tests make up, odd rows included."""

import random


def rows_of(texts):
    return [(i, t) for i, t in enumerate(texts)]


def documents(spark, rows):
    """rows: (doc_id, text); two more columns carry names that operators use themselves."""
    return spark.createDataFrame(
        [(i, t, "x", i) for i, t in rows], "doc_id long, text string, id string, n long"
    )


def made_up_texts(seed=1, n=40):
    """Random texts with exact copies, edited copies, a shared passage and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    texts = [" ".join(word() for _ in range(rng.randint(30, 150))) for _ in range(n)]
    passage = " ".join(word() for _ in range(80))
    for k in range(n):
        words = texts[rng.randrange(n)].split()
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    for k in range(6):
        texts.append(f"{word()} {word()} {passage} {word()}")
    return [*texts, None, "", " \n\t", "One two", "one  TWO", "one", "été ÉTÉ", "a b c d " * 3000]
