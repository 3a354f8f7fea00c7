import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import load, write_table

# Synthetic edge cases for URL parsing.
EDGE_CASE_URLS = (
    None,
    "",
    "example.org/es/1",
    "HTTP://WWW.Example.ORG/es/x?y#z",
    "https://example.org",
    "https://notexample.org/es/",
    "x://com/de/",
    "https://a.com?u=http://b.org/",
    "://İ.org/en/1\n2",
)


@pytest.fixture(scope="session")
def corpus(data_root, tmp_path_factory) -> str:
    """Write the sf0.001 corpus tables with edge-case rows appended and return their directory."""
    edge_cases = {
        "documents": [
            {"doc_id": -1 - n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "pages": [
            {"page_id": -1 - n, "url": url} for n, url in enumerate(EDGE_CASE_URLS)
        ],
        "embeddings": [
            {"vec_id": -1},
            *({"vec_id": -n, "embedding": [n] * 64} for n in (2, 3)),
        ],
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in edge_cases.items():
        source = load(data_root / "sf0.001", name)
        write_table(
            data_dir,
            name,
            pa.concat_tables([source, pa.Table.from_pylist(rows, source.schema)]),
        )
    return str(data_dir)
