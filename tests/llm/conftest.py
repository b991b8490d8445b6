import pytest

WORDS = "stone river light under every window seven birds carry small letters over quiet hills".split()


def prose(seed: int, words: int) -> str:
    """Text without repeated passages, made up for the tests."""
    state, out = seed * 7919 + 1, []
    for _ in range(words):
        state = (state * 1103515245 + 12345) % 2**31
        out.append(WORDS[state // 65536 % len(WORDS)] + "aeiouy"[state // 7 % 6] * (state // 64 % 3))
    return " ".join(out)


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with null, empty, wordless, repeated and very long texts, null columns, and
    extra columns named like those that operators add."""
    long = prose(5, 30_000)
    near = prose(9, 400)
    rows = [(1, None, "en", "a"), (2, "", "en", None), (3, " \n\t ", None, "a"), (4, "!!! ???", "en", "a"),
            (5, prose(1, 120), "en", "a"), (6, prose(1, 120), "en", "b"), (7, near, "en", "b"),
            (8, near.replace(" ", " inserted ", 1), "fr", "b"), (9, long, "en", "a"),
            (10, "Zwölf Boxkämpfer jagen Viktor quer 日本 \U0001f389  über\n\nden Sylter Deich ", "de", "a"),
            (11, "one word repeated " * 60, None, None), (12, prose(3, 90) + " " + near, "en", "a"),
            (13, "two words", "en", "a"), (14, "two words", "en", "a")]
    return spark.createDataFrame(
        [(i, t, lang, source, None if t is None else len(t), "x", 0.5) for i, t, lang, source in rows],
        "doc_id long, text string, lang string, source string, n_chars long, component string, names double")


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.limit(0)
