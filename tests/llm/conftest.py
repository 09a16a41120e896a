import os

import pytest

from cohortflow.llm.tokens import read_definition

# Python workers find the library by this path, wherever the tests are started.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def definition():
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table with a column more than usual, whose name operators use themselves."""

    def make(texts, sources=None, langs=None, ids=None):
        rows = [(i if ids is None else ids[i], t, None if langs is None else langs[i], None if sources is None else sources[i], "x")
                for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, node string").repartition(3)

    return make
