"""Readers for JSON-LD knowledge base nodes."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from lurelens.limits import TASK_BYTES
from lurelens.operators.relational import repartition_for_parallelism
from lurelens.sources.filesystem import resolve_in_task
from lurelens.sources.scratch import materialize
from lurelens.sources.tables import is_parquet, read_for_parsing

NODE_SCHEMA = "node_no bigint, node_json string, embedding array<float>"

_NODES_PER_FILE = 2**40
_BATCH_BYTES = 1 << 20

# Matches everything up to and including the next bracket, brace or comma outside a JSON string.
_JSON_DELIMITER_PATTERN = re.compile(
    rb'(?:[^]["{},]++|"(?:[^"\\]++|\\.)*+")*+([][{},])', re.DOTALL
)
_GRAPH_START_PATTERN = re.compile(rb'\s*"@graph"\s*:\s*\[')


def iter_graph_items(
    stream: BinaryIO, chunk_size: int = _BATCH_BYTES
) -> Iterator[bytes]:
    """Yield the raw JSON of each ``@graph`` item, buffering only about one item plus ``chunk_size`` bytes."""
    buffer = b""
    start = 0
    position = 0
    depth = 0
    in_graph = False
    while chunk := stream.read(max(chunk_size, len(buffer) - start)):
        buffer, start, position = buffer[start:] + chunk, 0, position - start
        while match := _JSON_DELIMITER_PATTERN.match(buffer, position):
            delimiter, position = match[1], match.end()
            if not in_graph:
                start = position
                in_graph = depth == 1 and bool(_GRAPH_START_PATTERN.fullmatch(match[0]))
            elif depth == 2 and delimiter in b",]":
                if item := buffer[start : position - 1].strip():
                    yield item
                start, in_graph = position, delimiter == b","
            depth += (delimiter in b"[{") - (delimiter in b"]}")
    if depth:
        raise ValueError("the document ends inside a list or an object")


class _GraphReader(DataSourceReader):
    def __init__(self, files: list[str]):
        self._files = files

    def partitions(self) -> list[InputPartition]:
        return [
            InputPartition(indexed_file)
            for indexed_file in enumerate(sorted(self._files))
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        file_no, uri = partition.value
        fs, path = resolve_in_task(uri)
        nodes, batch_bytes = [], 0
        with fs.open_input_stream(path) as stream:
            for node_no, item in enumerate(
                iter_graph_items(stream), file_no * _NODES_PER_FILE
            ):
                nodes.append(
                    {"node_no": node_no, "node_json": item.decode(errors="replace")}
                )
                if (batch_bytes := batch_bytes + len(item) + 64) > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(nodes)
                    nodes, batch_bytes = [], 0
        if nodes:
            yield pa.RecordBatch.from_pylist(nodes)


class GraphSource(DataSource):
    """Incrementally reads ``@graph`` arrays from plain or compressed files of any size, one partition per file.

    The ``files`` option is a JSON array of URIs, which the executors open with PyArrow.
    """

    @classmethod
    def name(cls) -> str:
        return "jsonld_graph"

    def schema(self) -> str:
        return "node_no bigint, node_json string"

    def reader(self, schema) -> DataSourceReader:
        return _GraphReader(json.loads(self.options["files"]))


def read_knowledge_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read nodes as ``NODE_SCHEMA`` from a Parquet table or, with null embeddings, from JSON-LD ``@graph`` arrays.

    Spark's JSON reader loads a whole document into one row, so it is used only for a single small file. Other inputs
    are parsed incrementally, and their nodes are numbered in file name order.
    """
    if is_parquet(path):
        return read_for_parsing(spark, path, NODE_SCHEMA)
    files_df = spark.read.format("binaryFile").load(path)
    files = files_df.inputFiles()
    if (
        len(files) <= 1
        and files_df.filter(f"length > {TASK_BYTES.of(files_df)}").isEmpty()
    ):
        document = spark.read.json(path, "`@graph` array<string>", multiLine=True)
        nodes = document.selectExpr("posexplode(`@graph`) AS (node_no, node_json)")
    else:
        spark.dataSource.register(GraphSource)
        nodes = materialize(
            spark.read.load(format=GraphSource.name(), files=json.dumps(files))
        )
    columns = (
        "bigint(node_no) AS node_no",
        "node_json",
        "CAST(NULL AS array<float>) AS embedding",
    )
    return repartition_for_parallelism(nodes, "node_no").selectExpr(*columns)
