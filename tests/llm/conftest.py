"""Fixtures for the corpus queries: the sample corpus, a synthetic edge-case corpus, and an empty corpus."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import make_edge_case_documents

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "benchmark": {"item_id": "int64", "text": "string"},
}

# All URLs are synthetic.
EDGE_CASE_URLS = (
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "https://",
        "https://net",
        "https://net/",
        "https://a.net?x=/",
        "x://.net/",
    ),
    *(
        "HTTPS://WWW.Example.NET/en/a",
        "https://example.net/EN/",
        "https://example.net/en",
        "https://anexample.net/en/",
    ),
    *(
        "https://example.com/de/x#y",
        "https://example.com:80/de/",
        "https://É.org/fr/\nx",
    ),
    *("https://casino.org/fr/1", "https://big-casino7.org/de/", "https://roads.org/"),
    *("a://b.org/fr/?u=c://d.net/", "https://" + "a." * 5000 + "net/"),
)


@dataclass(frozen=True)
class Corpus:
    path: str

    def rows(self, table, *columns):
        arrow_table = pq.read_table(
            f"{self.path}/{table}.parquet", columns=list(columns)
        )
        return [tuple(row.values()) for row in arrow_table.to_pylist()]

    @property
    def documents(self):
        return self.rows("documents", "doc_id", "text")


def write_corpus(folder, **tables):
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns.items())),
            folder / f"{name}.parquet",
        )
    return Corpus(str(folder))


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    documents = make_edge_case_documents()
    excerpts = [" ".join(text.split()[5:25]).title() for _, text in documents[-14:-11]]
    benchmark_items = [
        *zip((9, 10, None), excerpts),
        (10, excerpts[0]),
        (2, "Two, words!"),
        (3, None),
        (4, "?!"),
        (5, "ha ha ha"),
    ]
    pages = [
        *enumerate(EDGE_CASE_URLS),
        (None, EDGE_CASE_URLS[9]),
        (9, EDGE_CASE_URLS[9]),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=documents,
        benchmark=benchmark_items,
        pages=pages,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def sample_corpus(sample):
    return Corpus(str(sample.path))


@pytest.fixture(params=["sample_corpus", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
