"""Results of SQL queries on a database, with stored copies for later runs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabprep.session import CHECKPOINT_CONF, checkpoint_root
from tabprep.sources.files import stored_table
from tabprep.sources.tables import SCHEMAS, read_table


def query_store(spark: SparkSession, database: str, query: str, name: str) -> str:
    """Folder for the stored result of a query; another query or database has another folder."""
    private = checkpoint_root(spark)
    root = spark.conf.get(CHECKPOINT_CONF, None) or private
    mark = hashlib.sha256(f"{database}\n{query}".encode()).hexdigest()[:32]
    return f"{root.rstrip('/')}/{name}-{mark}"
