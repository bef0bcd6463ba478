import pytest
from pyspark.sql import functions as F

# Texts invented for the tests: odd, empty, null, repeated and very long ones.
ODD_TEXTS = [None, "", " ", "\n\n", "one", "one two three", "a  b \t c\n", "Ünï çödé ▁ 日本 🎉", "a\0b",
             "same text here for two rows now", "same text here for two rows now", "w " * 20_000,
             " ".join(f"word{i}" for i in range(3_000))]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with odd texts, a repeated row, a null language and clashing extra columns."""
    rows = [(i, t, "en" if i % 2 else None, "s", 5, 1.0, 2) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        rows + rows[9:10], "doc_id long, text string, lang string, source string, n_chars long, "
        "score double, component_id int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where(F.lit(False))


@pytest.fixture(scope="session")
def labels(spark):
    """Two hundred labelled ids: every fourth is toxic, every fifth of bad quality."""
    return spark.createDataFrame([(i, int(i % 5 != 0), int(i % 4 == 0)) for i in range(200)],
                                 "doc_id long, quality int, toxic int")


@pytest.fixture(scope="session")
def no_labels(labels):
    return labels.where(F.lit(False))
