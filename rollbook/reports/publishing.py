"""Jobs that export reports and rosters as files for downstream consumers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from rollbook.functions.statuses import is_active
from rollbook.operators.frames import union_all
from rollbook.operators.numbering import number_within
from rollbook.plans.coursework import repartition_by_student, get_enrollments
from rollbook.plans.terms import get_offerings_with_term_and_course, get_reporting_term
from rollbook.reports.term_reports import TERM_REPORTS
from rollbook.session import run_concurrently
from rollbook.sources.csv_files import LOSSLESS_CSV_OPTIONS
from rollbook.sources.registry import Registry, Source, open_registry
from rollbook.sources.releases import Layout, latest_release

_OFFERING_LABELS = ["offering_id", "term_id", "term", "course_code"]
_ROSTER_COLUMNS = (
    "enrollment_id",
    "term",
    "course_code",
    "offering_id",
    "line_no",
    "student_id",
    "last_name",
    "first_name",
    "final_grade",
)


def build_all_reports(
    spark: SparkSession, db: Registry, term_id: int | None
) -> dict[str, DataFrame]:
    """Build the six term reports, keyed by name."""
    reports = run_concurrently(
        spark, [partial(report, spark, db, term_id) for report in TERM_REPORTS]
    )
    return {
        report.__name__: df for report, df in zip(TERM_REPORTS, reports, strict=True)
    }


def publish_reports(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    term_id: int | None = None,
) -> DataFrame:
    """Publish each of a term's six reports to its own directory, preserving sort order.

    Returns each report's name, the term name and the row count read back from the output.
    """
    db = open_registry(spark, source)
    term = get_reporting_term(db, term_id)
    reports = build_all_reports(spark, db, term_id)
    release = latest_release(spark, output_dir).publish(
        reports, notes={"term_id": term.term_id}
    )
    return union_all(
        release[name].agg(
            lit(name).alias("report"),
            lit(term.name).cast("string").alias("term"),
            count("*").alias("row_count"),
        )
        for name in reports
    )


def export_rosters(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export numbered class rosters as CSV partitioned by term, and return the rows read back.

    The partition key is the term id, which unlike the term name is always safe in a path. Quotes,
    line breaks and surrounding whitespace are preserved. All string columns in a roster are
    required, so an empty field is read back as an empty string, and only the grade can be null.
    """
    db = open_registry(spark, source)
    sort_columns = ["last_name", "first_name", "enrollment_id"]
    # Assign line numbers last, so the same bounded-size tasks both sort and write the files.
    enrollments = (
        repartition_by_student(
            db, get_enrollments(db, get_offerings_with_term_and_course(db), is_active())
        )
        .join(db.students, "student_id")
        .select(*_OFFERING_LABELS, *sort_columns, "student_id", "final_grade")
    )
    rosters = number_within(enrollments, ["offering_id"], sort_columns, "line_no")
    release = latest_release(spark, output_dir).publish(
        {"rosters": rosters.select(*_ROSTER_COLUMNS, "term_id")},
        layout=Layout("csv", LOSSLESS_CSV_OPTIONS, partition_by=["term_id"]),
    )
    return release["rosters"].drop("term_id").fillna("")
