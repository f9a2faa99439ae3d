"""Read only the wanted records and columns of archive files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crawlframes.operators.records import scan
from crawlframes.schema import RAW_COLUMNS
from crawlframes.sources.archive import read_archive_records
from crawlframes.sources.values import BLOCK_COLUMNS, HEAD_COLUMNS, Test


def read_selected(spark: SparkSession, paths, columns: Sequence[str] = RAW_COLUMNS, where: Test | None = None, *,
                  keep: Sequence[str] = (), lenient: bool = False, profile: str = "strict", lower_header_keys: bool = False,
                  **reading) -> DataFrame:
    """The columns of the records for which ``where`` is true; equal to a full read that is filtered afterwards.

    The condition is tested while a file is read.  The block of a record that
    fails on its headers is skipped, and so are all blocks if only header columns
    are asked for; HTTP headers need the start of a block alone.  The condition
    belongs to this DataFrame, so the same files can be read with others.
    ``reading`` goes to ``read_archive_records``, the other arguments to ``scan``.
    """
    needs = "whole" if set(columns) & set(BLOCK_COLUMNS) else "head" if set(columns) & set(HEAD_COLUMNS) else "none"
    tolerant = profile == "tolerant"
    records = read_archive_records(spark, paths, where=where, blocks=needs, tolerant=tolerant, lenient=lenient or tolerant, **reading)
    return scan(records, columns, keep=keep, lenient=lenient, profile=profile, lower_header_keys=lower_header_keys)
