import pytest

#: Rows made up for the tests: null, empty, blank, very long and repeated texts, with extra columns
#: that are named like columns of the results.
ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d", "word " * 30_000, "same text here for all of us to read now ok",
             "same text here for all of us to read now ok", "Grüße aus Köln, naïve café! 5th.\nGrüße aus Köln, naïve café! 5th."]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else "web", None, i, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, size long, kept string").cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
