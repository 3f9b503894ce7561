"""Enforce data retention: delete expired persons, and rows only they reference, from staging and the star schema.

A person is identified by non-empty first and last names (case- and accent-insensitive) and a birth date (null-safe).
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, isnotnull, lit

from cohortmill import schema
from cohortmill.operators.constraints import ConstraintViolation, dangling_ids
from cohortmill.operators.joins import lookup, lookup_distinct
from cohortmill.operators.rows import union_all
from cohortmill.plans.cleaning import IDENTITY, with_name_keys
from cohortmill.plans.staging import STAGING
from cohortmill.plans.warehouse import FOREIGN_KEYS
from cohortmill.schema import PRIMARY_KEYS
from cohortmill.session import run_concurrently
from cohortmill.sources import counts
from cohortmill.sources.scratch import materialize, temporary_steps
from cohortmill.sources.store import Load
from cohortmill.sources.tables import Star

PURGED_ROWS = "purged_rows"

# Schools hold no personal data, so they are retained even when no longer referenced.
_PERSONAL_FOREIGN_KEYS = [
    fk for fk in FOREIGN_KEYS if fk.parent not in (schema.SCHOOLS, schema.STUDENTS)
]


def find_expired_persons(staging: DataFrame, star: Star, cutoff_year: int) -> DataFrame:
    """Return the persons whose latest study year, across staging and the fact table, is before ``cutoff_year``."""
    last_years = (
        star.student_facts("annee")
        .groupBy("id_etudiant")
        .agg(F.max("annee").alias("annee"))
    )
    warehouse_years = lookup_distinct(
        star.students, last_years, ["id_etudiant"], how="inner"
    )
    person_years = with_name_keys(
        union_all(
            df.select(*schema.PERSON_YEAR_KEY) for df in (staging, warehouse_years)
        )
    )
    persons = (
        person_years.filter("nom_key != '' AND prenom_key != ''")
        .groupBy(*IDENTITY)
        .agg(F.max("annee").alias("annee"))
    )
    return persons.filter(col("annee") < cutoff_year).drop("annee")


def purge(staging: DataFrame, star: Star, load: Load, cutoff_year: int) -> DataFrame:
    """Rewrite staging and the seven star tables without expired persons, and return the deletion log.

    Deletes the staging, student and fact rows of everyone returned by ``find_expired_persons``, and any employment,
    subject list, project or internship referenced only by deleted rows. Remaining rows keep their ids, and the
    purge is idempotent. The log contains no person names, only each row's ``table_name``, ``deleted_id`` and
    ``annee``. The load fails if the purge would create a new orphaned foreign key.
    """
    tables = {STAGING: staging, **star.tables()}
    with temporary_steps(load.spark):
        marked = _marked(
            staging,
            star,
            materialize(
                _mark_for_deletion(find_expired_persons(staging, star, cutoff_year))
            ),
        )
        outputs = {
            name: marked[name].filter("_goes IS NULL").select(*tables[name].columns)
            for name in marked
        }
        outputs[PURGED_ROWS] = union_all(
            _build_deletion_log(name, df) for name, df in marked.items()
        )
        writes = {
            name: partial(counts.replace_table, load, name, df)
            for name, df in (tables | outputs).items()
        }
        run_concurrently(load.spark, writes)
    _enforce_no_new_orphans(tables, Star(load.read).tables())
    return load.read(PURGED_ROWS)


def _mark_for_deletion(keys: DataFrame) -> DataFrame:
    return keys.withColumn("_goes", lit(True))


def _marked(staging: DataFrame, star: Star, former: DataFrame) -> dict[str, DataFrame]:
    """Return the tables subject to purging, with the deletion flag ``_goes`` (true to delete, otherwise null)."""
    person_tables = {STAGING: staging, schema.STUDENTS: star.students}
    marked = {
        name: lookup(with_name_keys(df), former, null_safe=IDENTITY)
        for name, df in person_tables.items()
    }
    expired_students = materialize(
        marked[schema.STUDENTS].filter("_goes").select("id_etudiant", "_goes")
    )
    marked[schema.FACTS] = lookup(star.facts, expired_students, ["id_etudiant"])

    def unpivot_foreign_keys(child: str) -> DataFrame:
        columns = [fk.column for fk in _PERSONAL_FOREIGN_KEYS if fk.child == child]
        return marked[child].unpivot("_goes", columns, "fk_column", "id")

    references = union_all(map(unpivot_foreign_keys, schema.PARENT_TABLES)).groupBy(
        "fk_column", "id"
    )
    ids_to_delete = materialize(
        references.agg(every(isnotnull("_goes")).alias("_goes")).filter("_goes")
    )
    for fk in _PERSONAL_FOREIGN_KEYS:
        parent_ids = ids_to_delete.filter(col("fk_column") == fk.column).select(
            col("id").alias(fk.column), "_goes"
        )
        marked[fk.parent] = lookup_distinct(
            star.read(fk.parent), parent_ids, [fk.column]
        )
    return marked


def _build_deletion_log(table: str, marked: DataFrame) -> DataFrame:
    key = (
        col(PRIMARY_KEYS[table]) if table in PRIMARY_KEYS else lit(None).cast("bigint")
    )
    year = col("annee") if "annee" in marked.columns else lit(None).cast("int")
    return marked.filter("_goes").select(
        lit(table).alias("table_name"), key.alias("deleted_id"), year.alias("annee")
    )


def _enforce_no_new_orphans(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> None:
    orphan = (
        dangling_ids(after, after, FOREIGN_KEYS)
        .subtract(dangling_ids(before, before, FOREIGN_KEYS))
        .first()
    )
    if orphan:
        raise ConstraintViolation(
            f"The purge would leave {orphan.child_table}.{orphan.fk_column} {orphan.missing_id} dangling."
        )
