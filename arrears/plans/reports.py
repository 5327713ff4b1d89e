"""Reports from any reading SQL text, written as files.

The text and its values come from the caller. A value is only ever data: Spark puts it in the place of its ``:name``
as a literal. The parsed text is checked before anything runs, so what would write, change or call code never starts.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from arrears.settings import output_dir
from arrears.sources.sinks import path_exists, write_delimited
from arrears.sources.staging import staged
from arrears.sources.tables import read_table

# Newly placed contracts per portfolio.
NEW_CONTRACTS = """
SELECT id_carteira, count(*) AS contratos, sum(principal) AS principal
FROM contrato
WHERE data_importacao >= CAST(:inicio AS TIMESTAMP_NTZ)
  AND data_importacao < CAST(CAST(:fim AS DATE) + INTERVAL 1 DAY AS TIMESTAMP_NTZ)
GROUP BY id_carteira
"""
FIRST_HALF_YEAR = {"inicio": "2024-01-01", "fim": "2024-06-30"}

# Statements that do more than read, or whose tables only show when they run, and functions that call any code.
_PLANS = "org.apache.spark.sql.catalyst"
NOT_READING = [f"{_PLANS}.plans.logical.{name}" for name in ("Command", "ParsedStatement")] + [
    f"{_PLANS}.analysis.{name}" for name in ("UnresolvedExecuteImmediate", "PlanWithUnresolvedIdentifier")
]
CODE_FUNCTIONS = {"reflect", "try_reflect", "java_method"}


def _nodes(plan) -> Iterator:
    """A parsed plan with all its parts, subqueries and named queries included."""
    yield plan
    for parts in (plan.children(), plan.innerChildren(), plan.subqueries()):
        for i in range(parts.size()):
            yield from _nodes(parts.apply(i))


def _expressions(expression) -> Iterator:
    yield expression
    for i in range(expression.children().size()):
        yield from _expressions(expression.children().apply(i))


def tables_read(spark: SparkSession, sql: str) -> set[str]:
    """Names of the tables that a text reads; a ValueError if it does anything but read.

    Names that the text itself gives to queries (WITH) are not among them.
    """
    jvm = spark._jvm

    def of_class(name: str):
        return jvm.org.apache.spark.util.Utils.classForName(name, True, False)

    refused = [of_class(name) for name in NOT_READING]
    relation, named, function = (
        of_class(f"{_PLANS}.{name}") for name in ("analysis.UnresolvedRelation", "plans.logical.UnresolvedWith", "analysis.UnresolvedFunction"))
    read, own = set(), set()
    for node in _nodes(spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)):
        if any(kind.isInstance(node) for kind in refused):
            raise ValueError("the text does more than read tables")
        if relation.isInstance(node):
            read.add(node.multipartIdentifier().mkString("."))
        if named.isInstance(node):
            own |= {node.cteRelations().apply(i)._1() for i in range(node.cteRelations().size())}
        for i in range(node.expressions().size()):
            for part in _expressions(node.expressions().apply(i)):
                if function.isInstance(part) and part.nameParts().last().lower() in CODE_FUNCTIONS:
                    raise ValueError("the text calls code outside SQL")
    return read - own


def run_report(spark: SparkSession, source: str, sql: str, args: dict | None = None) -> DataFrame:
    """The result of a reading text over the tables in ``source``, under their own names.

    The tables are views of a session of their own, so the text sees nothing else and leaves nothing behind.
    """
    apart = spark.newSession()
    for name in sorted(tables_read(spark, sql)):
        if not name.isidentifier() or not path_exists(spark, f"{source}/{name}.parquet"):
            raise ValueError(f"unknown table {name}")
        read_table(apart, source, name).createOrReplaceTempView(name)
    return apart.sql(sql, args=args or {})


def sql_report(spark: SparkSession, source: str, sql: str = NEW_CONTRACTS, args: dict | None = None, output: str | None = None) -> DataFrame:
    """Run a reading text and write its rows to ``output``/sql_report as a comma-delimited file with BOM and header.

    ``args`` holds the value of every ``:name`` in the text. Without a text, the newly placed contracts of a half year
    are reported. A text that does more than read, an unknown table or a missing value fails before anything is written.
    """
    rows = staged(run_report(spark, source, sql, FIRST_HALF_YEAR if args is None and sql == NEW_CONTRACTS else args), "sql-report")
    write_delimited(rows, f"{output_dir(spark, output)}/sql_report", sep=",", bom=True)
    return rows
