"""Terms: their order, the one being reported on, and the offerings that belong to them."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, collect_list, lit, struct

from rollbook.operators.merge import last_per_key
from rollbook.sources.registry import Registry

# Terms can share a start date, so the id settles their order.
TERM_ORDER = ["start_date", "term_id"]


def get_reporting_term(db: Registry, term_id: int | None = None) -> Row:
    """The term with `term_id`, or else the latest. All fields are null if there is no such term.

    Fetching this one row lets the filter on its id reach the Parquet scan of the offerings.
    """
    term = _filter_terms(db, term_id).orderBy(TERM_ORDER, ascending=False).first()
    return term or Row(term_id=None, name=None, start_date=None, end_date=None)


def get_term_offerings(db: Registry, term_id: int | None = None) -> DataFrame:
    """The offerings of the reporting term, with its name as ``term``. Each scope has its own."""
    if db.scope:
        terms = last_per_key(_filter_terms(db, term_id), db.scope, TERM_ORDER)
        key = db.key("term_id")
        return db.offerings.join(terms.select(*key, col("name").alias("term")), key)
    term = get_reporting_term(db, term_id)
    offerings = db.offerings.filter(col("term_id") == term.term_id)
    return offerings.withColumn("term", lit(term.name).cast("string"))


def get_term_timetable(db: Registry, term_id: int | None = None) -> Registry:
    """The registry with its offerings and sessions narrowed to those of the reporting term."""
    offerings = get_term_offerings(db, term_id)
    sessions = db.sessions.join(offerings, db.key("offering_id"), "left_semi")
    return db.with_tables(course_offerings=offerings, schedule_sessions=sessions)


def get_offerings_with_term(db: Registry) -> DataFrame:
    """The offerings whose term exists, with its name as ``term`` and its dates."""
    return db.offerings.join(
        db.terms.withColumnRenamed("name", "term"), db.key("term_id")
    )


def get_offerings_with_term_and_course(db: Registry) -> DataFrame:
    """The offerings whose term and course exist, with the columns of both."""
    return get_offerings_with_term(db).join(db.courses, db.key("course_id"))


def build_terms_array(db: Registry, *columns: str) -> Column:
    """All terms as one array of structs. A calendar gains a few terms a year, so it stays tiny."""
    return db.terms.agg(collect_list(struct(*columns))).scalar()


def _filter_terms(db: Registry, term_id: int | None) -> DataFrame:
    return db.terms if term_id is None else db.terms.filter(col("term_id") == term_id)
