from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest

from portalyard.llm.bpe import BytePairCodec
from portalyard.llm.pii import fit_detector
from portalyard.llm.queries import BYTE_RANKS_FILE, tokenizer_file
from tests.conftest import data_folder


@dataclass(repr=False)
class Corpus:
    folder: str

    def rows(self, table, *columns):
        return list(
            zip(
                *pq.read_table(f"{self.folder}/{table}.parquet", columns=list(columns))
                .to_pydict()
                .values()
            )
        )

    @property
    def documents(self):
        return self.rows("documents", "doc_id", "text")


@pytest.fixture(scope="session")
def small_corpus():
    return Corpus(data_folder("sf0.001"))


@pytest.fixture(scope="session")
def corpus():
    return Corpus(data_folder("sf0.01"))


@pytest.fixture(scope="session")
def large_corpus():
    return Corpus(data_folder("sf0.1"))


@pytest.fixture(scope="session")
def codec():
    return BytePairCodec.from_file(tokenizer_file(BYTE_RANKS_FILE))


@pytest.fixture(scope="session")
def detector():
    return fit_detector()
