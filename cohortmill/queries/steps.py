"""Individual pipeline steps, each applied to a full table.

Each query runs one cleaner, merge rule, lookup or connector on real data. Use them to trace
an unexpected value in a job's output back to the rule that produced it.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from cohortmill import schema
from cohortmill.functions import dates, text, values
from cohortmill.operators import joins, merge, numbering, profiling, rows
from cohortmill.plans import cleaning, dimensions, export, staging
from cohortmill.schema import (
    DATE_COLUMNS,
    NAME_COLUMNS,
    PERSON_KEY,
    PERSON_YEAR_KEY,
    PRIMARY_KEYS,
    RECORD_COLUMNS,
    RECORD_TYPES,
    TEXT_COLUMNS,
)
from cohortmill.sources import csv_records, csv_tables, workbooks
from cohortmill.sources.jdbc import open_database
from cohortmill.sources.scratch import (
    materialize,
    new_scratch_path,
    create_scratch_store,
)
from cohortmill.sources.store import Store
from cohortmill.sources.tables import (
    Star,
    read_delivered_files,
    read_table,
    sheet_rows,
    staging_rows,
    read_stored_star,
)

# Connectors


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging table to CSV and read it back."""
    output_dir = new_scratch_path(spark, "csv")
    csv_tables.write_csv(staging_rows(spark, data_dir), output_dir)
    return csv_tables.read_typed_csv(spark, output_dir, RECORD_TYPES)


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaning job's single-file CSV output and read back four columns by header name."""
    with create_scratch_store(spark, "clean").load() as load:
        cleaning.publish_single_file(
            materialize(cleaning.person_years(sheet_rows(spark, data_dir))), load
        )
    return csv_tables.scan_csv(
        spark, load.path(cleaning.SINGLE_FILE), ["publie", "annee", *NAME_COLUMNS]
    )


def sink_json_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging table's quality metrics to a JSON report and read them back."""
    with create_scratch_store(spark, "report").load() as load:
        load.write_json(
            cleaning.QUALITY_REPORT,
            cleaning.quality_report(staging_rows(spark, data_dir)),
        )
    return cleaning.read_published_metrics(load)


def sink_jdbc(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Copy the star schema to a database and return the inserted row count per table."""
    with open_database(spark, "dwh", url) as database:
        inserted_counts = database.replace_tables(
            read_stored_star(spark, data_dir).tables(), PRIMARY_KEYS
        )
    return profiling.row_counts_to_df(spark, inserted_counts)


def scan_jdbc(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Copy the fact table to a database and read it back, partitioned by primary key range."""
    with open_database(spark, "dwh_copy", url) as database:
        database.replace_tables(
            {schema.FACTS: read_stored_star(spark, data_dir).facts},
            {schema.FACTS: "id_template"},
        )
        return materialize(database.read(schema.FACTS, "id_template"))


def count_in_database(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Copy the star schema to a database and count each table's rows using aggregate pushdown."""
    with open_database(spark, "dwh_copy", url) as database:
        database.replace_tables(read_stored_star(spark, data_dir).tables())
        return materialize(
            profiling.row_counts(database.catalog_tables(schema.STAR_TABLES))
        )


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two full refreshes of the staging table and read it by name from a new catalog schema."""
    store = Store(
        spark, new_scratch_path(spark, "ods"), catalog_schema=f"ods_{uuid4().hex}"
    )
    for _ in range(2):
        with store.load() as load:
            load.replace(staging.STAGING, staging_rows(spark, data_dir))
    staging_df = spark.table(f"{store.catalog_schema}.{staging.STAGING}")
    spark.sql(f"DROP TABLE {store.catalog_schema}.{staging.STAGING}")
    spark.sql(f"DROP SCHEMA {store.catalog_schema}")
    return staging_df


# Projections, filters and input validation


def _read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_records.read_records(
        read_delivered_files(spark, data_dir, "csv_files"), RECORD_COLUMNS
    ).drop("file_name")


def rename_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read workbook rows and map headers to column names, preserving null sentinels such as N/A."""
    decoded_df = cleaning.decode_workbooks(
        read_delivered_files(spark, data_dir, "workbooks")
    )
    raw_df = workbooks.data_rows(
        decoded_df, list(schema.SHEET_HEADERS), null_values=[""]
    )
    return rows.rename_headers(raw_df, schema.SHEET_HEADERS).drop("file_name")


def clean_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each sheet column independently, without cross-column repairs."""
    cleaners = {**cleaning.TEXT_CLEANERS, **cleaning.VALUE_PARSERS}
    return rows.clean_columns(
        sheet_rows(spark, data_dir).select("row_id", *RECORD_COLUMNS), cleaners
    )


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sheet's record columns, or raise an error listing all missing columns."""
    return rows.require_columns(
        read_table(spark, data_dir, "sheet_rows"), RECORD_COLUMNS
    ).select("row_id", *RECORD_COLUMNS)


def require_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging rows, or raise an error if the table is empty."""
    return rows.require_rows(staging_rows(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast records from the valid CSV files to the staging schema."""
    with create_scratch_store(spark, "ods").load() as load:
        return staging.ingest_delivery(
            read_delivered_files(spark, data_dir, "csv_files"), load
        ).drop("file_name")


def repair_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the internship dimension with inverted start and end dates swapped."""
    return rows.repair_date_range(
        read_stored_star(spark, data_dir).internships, "date_debut", "date_fin"
    )


def fill_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing internship hosts in the staging rows from the employer column."""
    return rows.fill_from_fallbacks(
        staging_rows(spark, data_dir), "stage_entreprise", "entreprise"
    )


def filter_any_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep staging rows with at least one populated employment column."""
    return rows.filter_any_present(
        staging_rows(spark, data_dir),
        ["date_embauche", "entreprise", "pays_entreprise"],
    )


def filter_required_and_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep staging rows with an internship host and at least one of country, start date or end date."""
    detail_columns = ["stage_pays", "stage_debut", "stage_fin"]
    return rows.filter_required_and_any(
        staging_rows(spark, data_dir), ["stage_entreprise"], detail_columns
    )


def filter_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep staging rows where year, school and subjects are all populated."""
    return rows.filter_present(
        staging_rows(spark, data_dir), ["annee", "ecole", "matiere"]
    )


def select_aliased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the staging internship columns, aliased to the dimension's column names."""
    return rows.select_aliased(
        staging_rows(spark, data_dir), dimensions.SOURCE_COLUMNS[schema.INTERNSHIPS]
    )


def explode_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each stored subject list into one row per subject."""
    return rows.explode_list(
        read_stored_star(spark, data_dir).subject_lists, "nom_matiere", "subject"
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the fact table by student and year, with null student ids last."""
    return rows.sort_rows(
        read_stored_star(spark, data_dir).facts, ["id_etudiant", "annee", "id_template"]
    )


# Lookups


def _lookup_member_ids(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    lookup_spec = dimensions.dimension_lookup_spec(
        table, read_table(spark, data_dir, table)
    )
    resolved_df = joins.lookup_all(
        dimensions.select_lookup_values(staging_rows(spark, data_dir), [table]),
        lookup_spec,
    )
    return resolved_df.select(*PERSON_YEAR_KEY, PRIMARY_KEYS[table])


def lookup_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staging row's employment id. Company and country are required; the hire date may be null."""
    return _lookup_member_ids(spark, data_dir, schema.EMPLOYMENTS)


def lookup_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staging row's school id."""
    return _lookup_member_ids(spark, data_dir, schema.SCHOOLS)


def lookup_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staging row's project id. Rows without a project match the all-null dimension member."""
    return _lookup_member_ids(spark, data_dir, schema.PROJECTS)


def lookup_internship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staging row's internship id, or null if unmatched."""
    return _lookup_member_ids(spark, data_dir, schema.INTERNSHIPS)


def _read_person_years_and_members(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    students_df = read_stored_star(spark, data_dir).students.select(
        "id_etudiant", *PERSON_KEY
    )
    return staging_rows(spark, data_dir).select(*PERSON_YEAR_KEY), students_df


def match_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join staging rows to the student dimension on the person key, returning one row per match."""
    return joins.join_many_to_many(
        *_read_person_years_and_members(spark, data_dir),
        NAME_COLUMNS,
        ["date_naissance"],
    )


def lookup_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join as in ``match_student``, but keep unmatched rows with a null id."""
    unmatched_df = joins.lookup(
        *_read_person_years_and_members(spark, data_dir),
        NAME_COLUMNS,
        ["date_naissance"],
        how="anti",
    )
    return match_student(spark, data_dir).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def join_subject_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join matched staging rows to their subject list ids on student and year."""
    bridge_df = rows.distinct_rows(
        read_stored_star(spark, data_dir).facts, ["id_etudiant", "annee", "id_matiere"]
    )
    return joins.join_many_to_many(
        match_student(spark, data_dir), bridge_df, ["id_etudiant", "annee"]
    )


# Merge rules and other aggregates


def _consolidate_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    rules = {name: cleaning.MERGE_RULES[name] for name in columns}
    return merge.merge_by_key(
        cleaning.standardize_with_keys(sheet_rows(spark, data_dir)),
        cleaning.MATCH_KEY,
        rules,
        "row_id",
    )


def consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sheet rows by match key, applying all merge rules."""
    return _consolidate_columns(
        spark,
        data_dir,
        [name for name in RECORD_COLUMNS if name in cleaning.MERGE_RULES],
    )


def first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person-year's first non-null nationality, school and project in sheet order."""
    return _consolidate_columns(spark, data_dir, ["nationalite", "ecole", "projet"])


def date_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person-year's latest hire date, earliest internship start and latest internship end."""
    return _consolidate_columns(
        spark, data_dir, ["date_embauche", "stage_debut", "stage_fin"]
    )


def longest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person-year's longest project description."""
    return _consolidate_columns(spark, data_dir, ["description_projet"])


def any_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each person-year's published flags with a boolean OR."""
    return _consolidate_columns(spark, data_dir, ["publie"])


def distinct_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each person-year's distinct subject column values in code-point order."""
    return _consolidate_columns(spark, data_dir, ["matiere"])


def collated_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each staged person-year's distinct subjects in dictionary order."""
    return dimensions.person_year_subjects(staging_rows(spark, data_dir))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staging rows."""
    return rows.distinct_rows(staging_rows(spark, data_dir), RECORD_COLUMNS)


def dedupe_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of year and foreign keys in the fact table."""
    facts_df = read_stored_star(spark, data_dir).facts
    return rows.distinct_rows(facts_df, facts_df.columns[1:])


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored warehouse table."""
    return profiling.row_counts(read_stored_star(spark, data_dir).tables())


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staging rows per school, sorted by descending count."""
    return profiling.value_counts(staging_rows(spark, data_dir), "ecole")


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each date column of the staging table."""
    return profiling.missing_counts(staging_rows(spark, data_dir), DATE_COLUMNS)


# Surrogate keys


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate key to each person in staging, ordering by name and birth date for deterministic ids."""
    persons_df = rows.distinct_rows(staging_rows(spark, data_dir), PERSON_KEY)
    return numbering.add_surrogate_keys(
        persons_df, "id_personne", [asc_nulls_last(name) for name in PERSON_KEY]
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employment dimension plus the employments found only in staging, which get new ids."""
    candidates_df = dimensions.employments(staging_rows(spark, data_dir))
    return numbering.insert_if_absent(
        read_stored_star(spark, data_dir).employments, candidates_df, "id_employe"
    )


# Column cleaners


def _clean_sheet_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str], cleaner: rows.Cleaner
) -> DataFrame:
    return rows.clean_columns(
        sheet_rows(spark, data_dir).select("row_id", *columns),
        dict.fromkeys(columns, cleaner),
    )


def squeeze_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the sheet's text columns and collapse internal whitespace."""
    return _clean_sheet_columns(spark, data_dir, TEXT_COLUMNS, text.squeeze_whitespace)


def name_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply French name capitalization to the sheet's name columns."""
    return _clean_sheet_columns(spark, data_dir, NAME_COLUMNS, text.name_case)


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the sheet's raw names and strip accents."""
    return _clean_sheet_columns(spark, data_dir, NAME_COLUMNS, text.fold_accents)


def match_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each sheet row's match key into a string, for tools that need a single-column join key."""
    keyed_df = cleaning.standardize_with_keys(sheet_rows(spark, data_dir))
    return keyed_df.select("row_id", cleaning.match_key_text().alias("match_key"))


def lenient_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently parse the sheet's published flags as booleans."""
    return _clean_sheet_columns(spark, data_dir, ["publie"], values.lenient_boolean)


def lenient_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sheet's birth dates in any supported format."""
    return _clean_sheet_columns(spark, data_dir, ["date_naissance"], dates.lenient_date)


def lenient_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently parse the sheet's study years as integers."""
    return _clean_sheet_columns(spark, data_dir, ["annee"], values.lenient_integer)


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the input CSV fields and convert empty strings and NULL (case-insensitive) to null."""
    return rows.clean_columns(
        _read_csv_records(spark, data_dir),
        dict.fromkeys(RECORD_COLUMNS, text.null_sentinels),
    )


def strict_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the published flags in the input CSV files, accepting only True and False."""
    flags_df = _read_csv_records(spark, data_dir).select(
        "file_id", "record_no", "publie"
    )
    return rows.clean_columns(flags_df, {"publie": values.strict_boolean})


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert empty strings in the staging rows to null."""
    return rows.clean_columns(
        staging_rows(spark, data_dir), dict.fromkeys(TEXT_COLUMNS, text.empty_to_null)
    )


def trim_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim staged internship hosts and countries and convert sentinels to null, as the dimension load does."""
    internships_df = staging_rows(spark, data_dir).select(
        "stage_entreprise", "stage_pays"
    )
    return rows.clean_columns(
        internships_df, dict.fromkeys(internships_df.columns, text.trim_sentinels)
    )


def boolean_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the staged published flags as they appear in the person-year CSV."""
    flags_df = staging_rows(spark, data_dir).select(*PERSON_YEAR_KEY, "publie")
    return rows.clean_columns(flags_df, {"publie": values.boolean_label})


def iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the staged dates as ISO strings, as they appear in the person-year CSV."""
    return rows.clean_columns(
        staging_rows(spark, data_dir).select(*DATE_COLUMNS),
        dict.fromkeys(DATE_COLUMNS, dates.iso_date),
    )


# End-to-end pipeline without publishing intermediate outputs


def raw_to_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flat view directly from the sheet rows, without publishing intermediate tables or exports."""
    staging_df = materialize(
        staging.stage_typed(cleaning.person_years(sheet_rows(spark, data_dir)))
    )
    tables, facts_df = dimensions.derive_star(staging_df)
    tables[schema.FACTS] = dimensions.number_from_one(schema.FACTS, facts_df)
    return export.flat_view(Star(tables.get))
