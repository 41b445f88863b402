import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tests.llm.corpus import SCHEMAS
from zoneflow.llm.queries import load_word_vocabulary
from zoneflow.sources.paths import LakePath


@pytest.fixture(scope="session")
def vocabulary():
    return load_word_vocabulary()


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a function that computes a document's expected token IDs directly with the tokenizer."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]


@pytest.fixture
def folder(spark, tmp_path) -> LakePath:
    return LakePath(spark, tmp_path / "out put")


@pytest.fixture
def make_corpus(spark, tmp_path):
    """Return a factory that writes a corpus from lists of dicts. Omitted tables are empty, omitted columns null."""

    def write_corpus(**tables: list[dict]) -> str:
        for name, schema in SCHEMAS.items():
            table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
            )
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_corpus
