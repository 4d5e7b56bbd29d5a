"""Fund registry: clean snapshots, type-2 history, dimensions and the point-in-time join.

The registry publishes full snapshots that overwrite each other, so history is
rebuilt from them: each entity's rows across snapshots are compared with ``lag``
windows per id (an id has one row per snapshot, so the groups stay small) and
collapsed into maximal runs of equal values.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.contracts import TableSpec, _schema
from fundlake.functions.text import normalize_text
from fundlake.operators import tables
from fundlake.plans.panel import FundData
from fundlake.session import new_lake

CLASS_TRACKED = ["cnpj_classe", "classificacao", "indicador_desempenho", "classe_cotas", "publico_alvo", "situacao"]
FUND_HISTORY = ["cnpj_fundo", "tipo_fundo", "denominacao_social", "situacao", "cpf_cnpj_gestor", "cnpj_administrador"]
SUBCLASS_HISTORY = ["id_registro_classe", "situacao", "publico_alvo", "exclusivo", "previdencia"]
FUND_TRACKED = ["id_registro_fundo", "cpf_cnpj_gestor", "cnpj_administrador"]


def normalized(df: DataFrame, upper: bool) -> DataFrame:
    """Every string column NFC-composed, trimmed, single-spaced and optionally upper-cased."""
    cols = [
        normalize_text(F.col(f.name), upper).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def one_per_snapshot(df: DataFrame, id_col: str, values: list[str]) -> DataFrame:
    """Rows of ``values`` with exactly one distinct value set per (id, snapshot).

    Equal repeats count once; an id listed with differing values is left out of that
    snapshot.
    """
    d = df.select(id_col, "snapshot_date", *values).distinct()
    w = Window.partitionBy(id_col, "snapshot_date")
    return d.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") == 1).drop("_n")


def conflicting_ids(df: DataFrame, id_col: str, values: list[str]) -> DataFrame:
    """(id, snapshot) pairs dropped because their repeats differ."""
    d = df.select(id_col, "snapshot_date", *values).distinct()
    return d.groupBy(id_col, "snapshot_date").count().where(F.col("count") > 1).drop("count")


def snapshot_index(df: DataFrame) -> DataFrame:
    """Each distinct snapshot date with its position (one row per snapshot, a small frame)."""
    dates = df.select("snapshot_date").distinct()
    return dates.withColumn("snap", F.row_number().over(Window.orderBy("snapshot_date")))


def history(rows: DataFrame, snapshots: DataFrame, id_col: str, values: list[str]) -> DataFrame:
    """Maximal runs of consecutive snapshots with equal ``values`` per id.

    ``rows`` is one row per (id, snapshot). A missing snapshot closes a run. Returns
    ``valid_from``, ``valid_to`` (the snapshot after the run, null at the end) and
    ``is_current``.
    """
    r = rows.join(snapshots, "snapshot_date")
    w = Window.partitionBy(id_col).orderBy("snap")
    vals = F.struct(*[F.col(c) for c in values])
    prev_vals = F.lag(vals).over(w)
    new_run = (F.lag("snap").over(w).isNull()) | (F.lag("snap").over(w) != F.col("snap") - 1) | ~prev_vals.eqNullSafe(vals)
    r = r.withColumn("_new", new_run.cast("int"))
    r = r.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = r.groupBy(id_col, "_run").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max("snap").alias("_last"),
        F.max_by(vals, F.col("snap")).alias("_v"),
    )
    nxt = snapshots.select((F.col("snap") - 1).alias("_last"), F.col("snapshot_date").alias("valid_to"))
    out = runs.join(nxt, "_last", "left")
    return out.select(
        id_col, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
        *[F.col(f"_v.{c}").alias(c) for c in values],
    )


class Registry:
    """Clean registry frames over one folder of raw tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.data = FundData(spark, root)
        self.raw = self.data.raw

    def classes(self, upper: bool = True) -> DataFrame:
        return normalized(self.raw.registry_classes(), upper)

    def funds(self, upper: bool = True) -> DataFrame:
        return normalized(self.raw.registry_funds(), upper)

    def subclasses(self, upper: bool = True) -> DataFrame:
        return normalized(self.raw.registry_subclasses(), upper)

    def snapshots(self) -> DataFrame:
        return snapshot_index(self.raw.registry_classes())

    def class_rows(self) -> DataFrame:
        return one_per_snapshot(self.classes(), "id_registro_classe", CLASS_TRACKED)

    def scd2(self) -> DataFrame:
        return history(self.class_rows(), self.snapshots(), "id_registro_classe", CLASS_TRACKED)

    def fund_values(self) -> DataFrame:
        """Per (fund, snapshot): manager and administrator, null unless listed once consistently."""
        f = self.funds().select("id_registro_fundo", "snapshot_date", "cpf_cnpj_gestor", "cnpj_administrador").distinct()
        w = Window.partitionBy("id_registro_fundo", "snapshot_date")
        f = f.withColumn("_n", F.count(F.lit(1)).over(w))
        return f.select(
            F.col("id_registro_fundo").alias("_fund"),
            "snapshot_date",
            F.when(F.col("_n") == 1, F.col("id_registro_fundo")).alias("f_id"),
            F.when(F.col("_n") == 1, F.col("cpf_cnpj_gestor")).alias("cpf_cnpj_gestor"),
            F.when(F.col("_n") == 1, F.col("cnpj_administrador")).alias("cnpj_administrador"),
        ).distinct()

    def dim_fund_class(self) -> DataFrame:
        c = one_per_snapshot(self.classes(), "id_registro_classe", CLASS_TRACKED + ["id_registro_fundo"])
        f = self.fund_values()
        j = c.join(f, (c["id_registro_fundo"] == f["_fund"]) & (c["snapshot_date"] == f["snapshot_date"]), "left")
        rows = j.select(
            c["id_registro_classe"], c["snapshot_date"], *[c[x] for x in CLASS_TRACKED],
            F.col("f_id").alias("id_registro_fundo"), "cpf_cnpj_gestor", "cnpj_administrador",
        )
        return history(rows, self.snapshots(), "id_registro_classe", CLASS_TRACKED + FUND_TRACKED)

    @cached_property
    def class_dimension(self) -> DataFrame:
        """``dim_fund_class`` written once to the shared checkpoint folder and read back.

        Marts join the dimension several times in one plan; staging it builds the
        history from the snapshots once.
        """
        return tables.materialize(self.dim_fund_class(), new_lake(self.data.spark, "stage"), "dim-fund-class")


# ---- queries ---------------------------------------------------------------------

# Per registry table: the column that identifies an entity, and the CNPJs it must have.
REGISTRY_KEYS = {
    "registry_funds": ("id_registro_fundo", ["cnpj_fundo"]),
    "registry_classes": ("id_registro_classe", ["cnpj_classe"]),
    "registry_subclasses": ("id_subclasse", []),
}
DROPPED_IDS = TableSpec(
    "control/cvm/registry_dropped_ids",
    _schema(("id", T.StringType()), ("snapshot_date", T.DateType()), ("registry", T.StringType())),
    ("registry",),
)


def snapshot_table(name: str, schema: T.StructType) -> TableSpec:
    """The stored form of a registry table: its own columns, partitioned by snapshot date."""
    return TableSpec(f"silver/cvm/{name}", schema, ("snapshot_date",))


def clean_table(df: DataFrame, id_col: str, cnpj_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Normalized rows (case kept), one per (id, snapshot), CNPJs of 14 digits only.

    Returns the clean rows and the (id, snapshot) pairs dropped for differing repeats.
    """
    n = normalized(df, upper=False)
    ok = reduce(lambda a, b: a & b, [F.col(c).rlike(r"\A[0-9]{14}\z") for c in cnpj_cols], F.lit(True))
    n = n.where(ok)
    values = [c for c in n.columns if c not in (id_col, "snapshot_date")]
    return one_per_snapshot(n, id_col, values), conflicting_ids(n, id_col, values)


def load_registry(snapshots: DataFrame, name: str, lake: str) -> DataFrame:
    """Store the clean snapshots of one registry table and the ids left out; returns the former.

    Every snapshot date in ``snapshots`` is replaced, and so is the table's list of ids
    that a snapshot repeats with differing values.
    """
    id_col, cnpj_cols = REGISTRY_KEYS[name]
    rows, dropped = clean_table(snapshots, id_col, cnpj_cols)
    return _store(rows, dropped, snapshots, name, lake)


def _store(rows: DataFrame, dropped: DataFrame, snapshots: DataFrame, name: str, lake: str) -> DataFrame:
    spark = rows.sparkSession
    spec = snapshot_table(name, rows.schema)
    tables.overwrite_partitions(rows, lake, spec, snapshots)
    dropped = dropped.select(F.col(REGISTRY_KEYS[name][0]).cast("string").alias("id"), "snapshot_date", F.lit(name).alias("registry"))
    tables.overwrite_partitions(dropped, lake, DROPPED_IDS, spark.range(1).select(F.lit(name).alias("registry")))
    return tables.read_table(spark, lake, spec)


def registry_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the fund, class and subclass snapshots; returns the stored classes."""
    raw = Registry(spark, root).raw
    lake = new_lake(spark, "registry")
    stored = {name: load_registry(raw.table(name), name, lake) for name in REGISTRY_KEYS}
    classes = stored["registry_classes"]
    key = ["id_registro_classe", "snapshot_date"]
    return classes.select(*key, *[c for c in classes.columns if c not in key])


def registry_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: each class with its fund and each of its subclasses."""
    reg = Registry(spark, root)
    c = reg.classes()
    cv = [x for x in c.columns if x not in ("id_registro_classe", "snapshot_date")]
    c = one_per_snapshot(c, "id_registro_classe", cv)
    f = reg.funds()
    fv = [x for x in f.columns if x not in ("id_registro_fundo", "snapshot_date")]
    f = one_per_snapshot(f, "id_registro_fundo", fv).select(
        F.col("id_registro_fundo").alias("f_fund"), F.col("snapshot_date").alias("f_snap"),
        "cnpj_fundo", "cpf_cnpj_gestor", "cnpj_administrador",
    )
    s = reg.subclasses()
    sv = [x for x in s.columns if x not in ("id_subclasse", "snapshot_date")]
    s = one_per_snapshot(s, "id_subclasse", sv).select(
        "id_subclasse", F.col("id_registro_classe").alias("s_class"), F.col("snapshot_date").alias("s_snap"),
        F.col("publico_alvo").alias("subclass_publico_alvo"),
    )
    j = c.join(f, (c["id_registro_fundo"] == f["f_fund"]) & (c["snapshot_date"] == f["f_snap"]), "left")
    j = j.join(s, (j["id_registro_classe"] == s["s_class"]) & (j["snapshot_date"] == s["s_snap"]), "left")
    return j.select(
        "snapshot_date", "id_registro_classe", "id_subclasse", "id_registro_fundo", "cnpj_fundo", "cnpj_classe",
        "classificacao", "classe_cotas", "publico_alvo", "subclass_publico_alvo", "cpf_cnpj_gestor",
        "cnpj_administrador",
    )


def scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of fund classes from overwritten snapshots."""
    return Registry(spark, root).scd2()


def dim_fund_class(spark: SparkSession, root: str) -> DataFrame:
    """Class history with the fund's manager and administrator."""
    return Registry(spark, root).dim_fund_class()


def dimension(snapshots: DataFrame, name: str, tracked: list[str], lake: str) -> DataFrame:
    """History of the ``tracked`` values of one registry table's entities.

    One clean row per entity and snapshot is stored in the lake first, with the ids left
    out because a snapshot repeats them with differing values. Ids are taken as written.
    """
    id_col = REGISTRY_KEYS[name][0]
    values = normalized(snapshots.select(*tracked, F.struct(id_col, "snapshot_date").alias("_key")), upper=True)
    values = values.select(f"_key.{id_col}", "_key.snapshot_date", *tracked)
    rows = _store(one_per_snapshot(values, id_col, tracked), conflicting_ids(values, id_col, tracked), snapshots, name, lake)
    return history(rows, snapshot_index(snapshots), id_col, tracked)


def dim_fund(spark: SparkSession, root: str) -> DataFrame:
    """Who managed and administered each fund, under which name and status, and when."""
    return dimension(Registry(spark, root).raw.registry_funds(), "registry_funds", FUND_HISTORY, new_lake(spark, "registry"))


def dim_subclass(spark: SparkSession, root: str) -> DataFrame:
    """Class, audience, pension and exclusive flags of each subclass, and when they held."""
    return dimension(Registry(spark, root).raw.registry_subclasses(), "registry_subclasses", SUBCLASS_HISTORY,
                     new_lake(spark, "registry"))


def registry_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: classes added, removed, changed and unchanged against the previous one."""
    reg = Registry(spark, root)
    snaps = reg.snapshots()
    rows = reg.class_rows().join(snaps, "snapshot_date")
    vals = F.struct(*[F.col(c) for c in CLASS_TRACKED])
    cur = rows.select("id_registro_classe", "snap", vals.alias("cur"))
    prev = rows.select("id_registro_classe", (F.col("snap") + 1).alias("snap"), vals.alias("prev"))
    prev = prev.join(snaps.select("snap"), "snap", "left_semi")
    j = cur.join(prev, ["id_registro_classe", "snap"], "full")
    per = j.groupBy("snap").agg(
        F.count_if(F.col("prev").isNull()).alias("added"),
        F.count_if(F.col("cur").isNull()).alias("removed"),
        F.count_if(F.col("cur").isNotNull() & F.col("prev").isNotNull() & ~F.col("cur").eqNullSafe(F.col("prev"))).alias("changed"),
        F.count_if(F.col("cur").isNotNull() & F.col("prev").isNotNull() & F.col("cur").eqNullSafe(F.col("prev"))).alias("unchanged"),
    )
    out = snaps.join(per, "snap", "left")
    return out.select("snapshot_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                         for c in ("added", "removed", "changed", "unchanged")])


# Registry text in DuckDB SQL: NFC-composed, white space squeezed and trimmed, upper case.
def _normalized_sql(c: str) -> str:
    squeezed = f"regexp_replace(nfc_normalize({c}), '[\\s\\x{{85}}\\p{{Z}}]+', ' ', 'g')"
    return f"upper(regexp_replace({squeezed}, '^ | $', '', 'g'))"


# Class rows, one per (class, snapshot) with a single value set, and the snapshot
# positions, as DuckDB common table expressions.
CLASS_ROWS_CTE_SQL = f"""
norm AS (
  SELECT DISTINCT id_registro_classe, snapshot_date,
         {", ".join(f"{_normalized_sql(c)} AS {c}" for c in CLASS_TRACKED)}
  FROM registry_classes
), class_rows AS (
  SELECT * FROM norm
  QUALIFY count(*) OVER (PARTITION BY id_registro_classe, snapshot_date) = 1
), snaps AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS snap
  FROM (SELECT DISTINCT snapshot_date FROM registry_classes)
)
"""

_CLASS_VALUES = ", ".join(CLASS_TRACKED)

# Type-2 class history in plain SQL: a run starts at an id's first snapshot, after a
# missing snapshot, or where any tracked value changes (nulls compare equal).
CLASS_HISTORY_SQL = f"""
WITH {CLASS_ROWS_CTE_SQL},
marked AS (
  SELECT r.*, s.snap,
         CASE WHEN lag(s.snap) OVER w IS NULL OR lag(s.snap) OVER w <> s.snap - 1
                   OR lag(ROW({_CLASS_VALUES})) OVER w IS DISTINCT FROM ROW({_CLASS_VALUES})
              THEN 1 ELSE 0 END AS new_run
  FROM class_rows r JOIN snaps s USING (snapshot_date)
  WINDOW w AS (PARTITION BY r.id_registro_classe ORDER BY s.snap)
), runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY id_registro_classe ORDER BY snap
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM marked
), grouped AS (
  SELECT id_registro_classe, run, min(snapshot_date) AS valid_from, max(snap) AS last_snap,
         {", ".join(f"min({c}) AS {c}" for c in CLASS_TRACKED)}
  FROM runs GROUP BY id_registro_classe, run
)
SELECT g.id_registro_classe, g.valid_from, n.snapshot_date AS valid_to, n.snapshot_date IS NULL AS is_current,
       {", ".join(f"g.{c}" for c in CLASS_TRACKED)}
FROM grouped g LEFT JOIN snaps n ON n.snap = g.last_snap + 1
"""

# Added, removed, changed and unchanged classes per snapshot in plain SQL.
REGISTRY_CHANGES_SQL = f"""
WITH {CLASS_ROWS_CTE_SQL},
cur AS (
  SELECT r.id_registro_classe, s.snap, ROW({_CLASS_VALUES}) AS v
  FROM class_rows r JOIN snaps s USING (snapshot_date)
), prev AS (
  SELECT c.id_registro_classe, c.snap + 1 AS snap, c.v
  FROM cur c WHERE c.snap + 1 IN (SELECT snap FROM snaps)
), paired AS (
  SELECT coalesce(c.snap, p.snap) AS snap, c.v AS cur_v, p.v AS prev_v,
         c.id_registro_classe IS NOT NULL AS in_cur, p.id_registro_classe IS NOT NULL AS in_prev
  FROM cur c FULL JOIN prev p ON c.id_registro_classe = p.id_registro_classe AND c.snap = p.snap
)
SELECT s.snapshot_date,
       CAST(count(*) FILTER (WHERE in_cur AND NOT in_prev) AS BIGINT) AS added,
       CAST(count(*) FILTER (WHERE in_prev AND NOT in_cur) AS BIGINT) AS removed,
       CAST(count(*) FILTER (WHERE in_cur AND in_prev AND cur_v IS DISTINCT FROM prev_v) AS BIGINT) AS changed,
       CAST(count(*) FILTER (WHERE in_cur AND in_prev AND cur_v IS NOT DISTINCT FROM prev_v) AS BIGINT) AS unchanged
FROM snaps s LEFT JOIN paired p ON p.snap = s.snap
GROUP BY s.snapshot_date
"""

# Latest state of every class in plain SQL: its values at its last clean snapshot.
REGISTRY_LATEST_SQL = f"""
WITH {CLASS_ROWS_CTE_SQL}
SELECT id_registro_classe, snapshot_date AS last_snapshot_date, {_CLASS_VALUES}
FROM class_rows
QUALIFY row_number() OVER (PARTITION BY id_registro_classe ORDER BY snapshot_date DESC) = 1
"""


def registry_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest known state of every class, cancelled ones included."""
    reg = Registry(spark, root)
    h = reg.scd2()
    last = h.groupBy("id_registro_classe").agg(
        F.max_by(F.struct(*[F.col(c) for c in CLASS_TRACKED]), F.col("valid_from")).alias("v")
    )
    seen = reg.class_rows().groupBy("id_registro_classe").agg(F.max("snapshot_date").alias("last_snapshot_date"))
    return last.join(seen, "id_registro_classe").select(
        "id_registro_classe", "last_snapshot_date", "v.cnpj_classe", "v.classificacao", "v.indicador_desempenho",
        "v.classe_cotas", "v.publico_alvo", "v.situacao",
    )


def dim_company(spark: SparkSession, root: str) -> DataFrame:
    """One row per CNPJ root of the managers and administrators named in the registry."""
    f = Registry(spark, root).raw.registry_funds()
    cnpj = r"\A[0-9]{14}\z"
    mgr = f.where(F.col("cpf_cnpj_gestor").rlike(cnpj)).select(
        F.substring("cpf_cnpj_gestor", 1, 8).alias("cnpj_root"), "id_registro_fundo",
        F.col("gestor").alias("name"), F.lit(True).alias("m"), F.lit(False).alias("a"),
    )
    adm = f.where(F.col("cnpj_administrador").rlike(cnpj)).select(
        F.substring("cnpj_administrador", 1, 8).alias("cnpj_root"), "id_registro_fundo",
        F.col("administrador").alias("name"), F.lit(False).alias("m"), F.lit(True).alias("a"),
    )
    both = mgr.unionByName(adm)
    per = both.groupBy("cnpj_root").agg(
        F.bool_or("m").alias("is_manager"),
        F.bool_or("a").alias("is_administrator"),
        F.count_distinct(F.when(F.col("m"), F.col("id_registro_fundo"))).alias("funds_managed"),
        F.count_distinct(F.when(F.col("a"), F.col("id_registro_fundo"))).alias("funds_administered"),
        F.min("name").alias("name"),
    )
    return per.select("cnpj_root", "is_manager", "is_administrator", "funds_managed", "funds_administered",
                      normalize_text(F.col("name"), upper=False).alias("name"))


# ---- reports joined to the registry ----------------------------------------------

PIT_ATTRS = ["id_registro_classe", "classificacao", "classe_cotas", "publico_alvo", "indicador_desempenho",
             "cpf_cnpj_gestor"]


def one_class_at_a_time(dim: DataFrame) -> DataFrame:
    """The dimension cut into spans in which each CNPJ has one class: the smallest valid id.

    The dates on which any class of a CNPJ starts or ends bound its spans.
    """
    dates = dim.select("cnpj_classe", F.explode(F.array("valid_from", "valid_to")).alias("start"))
    spans = dates.where(F.col("start").isNotNull()).distinct().withColumn(
        "end", F.lead("start").over(Window.partitionBy("cnpj_classe").orderBy("start")))
    valid = (F.col("valid_from") <= F.col("start")) & (F.col("valid_to").isNull() | (F.col("start") < F.col("valid_to")))
    held = spans.join(dim, "cnpj_classe").where(valid)
    attrs = F.min_by(F.struct(*PIT_ATTRS), F.col("id_registro_classe")).alias("a")
    return held.groupBy("cnpj_classe", "start", "end").agg(attrs).select("cnpj_classe", "start", "end", "a.*")


def point_in_time(kept: DataFrame, dim: DataFrame) -> DataFrame:
    """Each kept row with the class attributes valid on its report date (null when none).

    An equi-join on the CNPJ with the span as a join condition. At most one span of a
    CNPJ covers a date, so every kept row gives exactly one row and is never regrouped;
    Spark broadcasts the dimension when its measured size allows.
    """
    d = one_class_at_a_time(dim).withColumnRenamed("cnpj_classe", "_cnpj")
    cond = (
        (kept["fund_class_cnpj"] == d["_cnpj"])
        & (d["start"] <= kept["report_date"])
        & (d["end"].isNull() | (kept["report_date"] < d["end"]))
    )
    return kept.join(d, cond, "left").select(*[kept[c] for c in kept.columns], *[d[c] for c in PIT_ATTRS])


def pit_rows(spark: SparkSession, root: str) -> DataFrame:
    reg = Registry(spark, root)
    return point_in_time(reg.data.panel, reg.class_dimension)


def point_in_time_join(spark: SparkSession, root: str) -> DataFrame:
    """Each kept report with the class attributes valid on its date."""
    return pit_rows(spark, root).select(
        "fund_class_cnpj", "subclass_id", "report_date", "net_assets", "net_flow", "id_registro_classe",
        "classificacao", "classe_cotas", "publico_alvo", "indicador_desempenho", "cpf_cnpj_gestor",
    )


def first_snapshot(registry_classes: DataFrame):
    """The earliest snapshot date (one scalar, read from the table's footers when possible)."""
    return registry_classes.agg(F.min("snapshot_date")).first()[0]


def registry_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per month: reported classes, how many the month's registry snapshots know, and the rate."""
    reg = Registry(spark, root)
    rc = reg.raw.registry_classes()
    first = first_snapshot(rc)
    known = rc.select(F.trunc("snapshot_date", "month").alias("reference_month"),
                      F.col("cnpj_classe").alias("fund_class_cnpj")).distinct().withColumn("hit", F.lit(True))
    reported = reg.data.panel.select("reference_month", "fund_class_cnpj").distinct()
    reported = reported.where(F.col("reference_month") >= F.trunc(F.lit(first), "month"))
    j = reported.join(known, ["reference_month", "fund_class_cnpj"], "left")
    per = j.groupBy("reference_month").agg(
        F.count(F.lit(1)).alias("classes"), F.count_if(F.col("hit").isNotNull()).alias("matched")
    )
    return per.select(
        "reference_month", "classes", "matched", (F.col("classes") - F.col("matched")).alias("unmatched"),
        (F.col("matched") / F.col("classes")).cast("double").alias("match_rate"),
    )


def unmatched_classes(spark: SparkSession, root: str) -> DataFrame:
    """Reported classes the registry never lists, with their first and last report."""
    reg = Registry(spark, root)
    rc = reg.raw.registry_classes()
    kept = reg.data.panel.where(F.col("report_date") >= F.lit(first_snapshot(rc)))
    known = rc.select(F.col("cnpj_classe").alias("fund_class_cnpj")).distinct()
    out = kept.join(known, "fund_class_cnpj", "left_anti")
    return out.groupBy("fund_class_cnpj").agg(
        F.min("report_date").alias("first_report"), F.max("report_date").alias("last_report"),
        F.count(F.lit(1)).alias("reports"),
    )
