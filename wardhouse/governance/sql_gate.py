"""Run user-supplied SQL with access restricted to the governed tables."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.governance.policies import (
    DOCTOR_ROLE,
    ROW_POLICY_TABLES,
    Principal,
    get_granted_tables,
    read_governed,
)
from wardhouse.plans.warehouse import Warehouse

# Built-in functions that can invoke arbitrary static JVM methods.
_REFLECTION_FUNCTIONS = ("reflect", "try_reflect", "java_method")

# Leaf nodes of an analysed plan that do not read from storage.
_ALLOWED_LEAF_NODES = (
    "OneRowRelation",
    "LocalRelation",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
)


def run_governed_query(
    spark: SparkSession, data_dir: str, principal: Principal, query: str
) -> DataFrame:
    """Run a read-only query on the principal's granted tables. Anything else raises ``PermissionError``.

    Rejected statements include DML, DDL, configuration changes, reads by file path, reads of tables and
    views in the cluster's catalog, scripts, and JVM reflection calls.
    """
    session = _create_governed_session(spark, data_dir, principal)
    try:
        # Spark executes commands eagerly. Wrap the statement in parentheses so that only a query parses.
        result_df = session.sql(f"(\n{query.rstrip().rstrip(';')}\n)")
    except ParseException as error:
        raise PermissionError(
            f"only a well-formed query is accepted: {error.getMessage()}"
        ) from error
    except AnalysisException as error:
        if error.getCondition() in ("TABLE_OR_VIEW_NOT_FOUND", "UNRESOLVED_ROUTINE"):
            raise PermissionError(
                f"not granted to role {principal.role}: {error.getMessage()}"
            ) from error
        raise
    if disallowed := sorted(
        set(_find_disallowed_nodes(result_df._jdf.queryExecution().analyzed()))
    ):
        raise PermissionError(
            f"role {principal.role} may read only its granted tables, and no {', '.join(disallowed)}"
        )
    return result_df


def _create_governed_session(
    spark: SparkSession, data_dir: str, principal: Principal
) -> SparkSession:
    """Create an isolated session that exposes each granted table as a temp view with its policies applied."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    for function in _REFLECTION_FUNCTIONS:
        session._jsparkSession.sessionState().catalog().dropTempFunction(
            function, False
        )

    warehouse = Warehouse(session, data_dir)
    for table in get_granted_tables(warehouse, principal):
        df = read_governed(warehouse, table, principal)
        if table in ROW_POLICY_TABLES and principal.role == DOCTOR_ROLE:
            # A non-deterministic filter blocks predicate pushdown. Without it, the caller's predicates would
            # also be evaluated on rows hidden by the row policy and could leak them in an error message.
            df = df.filter(F.spark_partition_id() >= 0)
        df.createTempView(table)
    return session


def _find_disallowed_nodes(plan: JavaObject) -> Iterator[str]:
    """Yield the names of plan nodes that access anything outside the session's temp views."""
    node_name = plan.nodeName()
    if node_name == "View":
        if plan.desc().identifier().database().isDefined():
            yield node_name
        return
    if node_name == "ScriptTransformation" or (
        plan.children().isEmpty() and node_name not in _ALLOWED_LEAF_NODES
    ):
        yield node_name
    for subplans in (plan.children(), plan.subqueries()):
        for i in range(subplans.size()):
            yield from _find_disallowed_nodes(subplans.apply(i))
