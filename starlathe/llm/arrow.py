"""Arrow batches for functions that Spark runs over partitions."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

_TYPES = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "string": pa.string(),
          "boolean": pa.bool_(), "binary": pa.binary()}

#: Applications whose workers have this package.
_supplied: set[str] = set()


@lru_cache
def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of "name type, name array<type>, ..."."""
    fields = []
    for column in ddl.split(","):
        name, kind = column.split()
        item = kind.removeprefix("array<").removesuffix(">")
        fields.append((name, pa.list_(_TYPES[item]) if item != kind else _TYPES[kind]))
    return pa.schema(fields)


def record_batch(ddl: str, columns: list) -> pa.RecordBatch:
    """A batch of the given schema from one list or Arrow array per column."""
    schema = arrow_schema(ddl)
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], ddl: str) -> DataFrame:
    """Run ``function`` over the batches of every partition; for ``DataFrame.transform``.

    Workers get this package along with the function, so it need not be installed there.
    """
    context = df.sparkSession.sparkContext
    if context.applicationId not in _supplied:
        package = Path(__file__).parents[1]
        archive = Path(tempfile.mkdtemp(prefix="starlathe-")) / "starlathe.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for file in package.rglob("*.py"):
                out.write(file, Path(package.name) / file.relative_to(package))
        context.addPyFile(str(archive))
        _supplied.add(context.applicationId)
    return df.mapInArrow(function, ddl)
