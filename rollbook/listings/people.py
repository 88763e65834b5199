"""Listings of students and instructors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_distinct, count_if, desc, lit, trim

from rollbook.functions.numbers import or_zero
from rollbook.functions.statuses import is_active, is_completed, is_dropped, is_enrolled
from rollbook.operators.merge import last_per_key
from rollbook.operators.numbering import number_rows
from rollbook.plans.coursework import (
    repartition_by_student,
    get_enrollments,
    get_passed_courses,
)
from rollbook.plans.terms import TERM_ORDER, get_offerings_with_term, get_term_offerings
from rollbook.sources.registry import Source, open_registry


def contact_list(spark: SparkSession, source: Source) -> DataFrame:
    """List every student's and instructor's email in one table, with their role."""
    db = open_registry(spark, source)
    students = db.students.selectExpr(
        "'student' AS role", "student_id AS person_id", "email"
    )
    staff = db.instructors.selectExpr(
        "'instructor' AS role", "instructor_id AS person_id", "email"
    )
    return students.unionByName(staff)


def mail_addressees(spark: SparkSession, source: Source) -> DataFrame:
    """Format each student as ``First Last <email>`` for a mail merge."""
    parts = ("first_name", lit(" "), "last_name", lit(" <"), trim("email"), lit(">"))
    students = open_registry(spark, source).students
    return students.select("student_id", concat(*parts).alias("addressee"))


def student_check_digits(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each student id's two ISO 7064 MOD 97-10 check digits, to catch card number typos."""
    check_digits = 98 - F.abs(col("student_id") % 97) * 100 % 97
    students = open_registry(spark, source).students
    return students.select("student_id", check_digits.cast("int").alias("check_digits"))


def student_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each student a row number (``entry``) in alphabetical order, for pagination."""
    order_by = ["last_name", "first_name", "student_id"]
    return number_rows(
        open_registry(spark, source).students.select(order_by), order_by, "entry"
    )


def current_students(
    spark: SparkSession, source: Source, term_id: int | None = None
) -> DataFrame:
    """List the distinct students enrolled in at least one offering in the term."""
    db = open_registry(spark, source)
    enrollments = get_enrollments(db, get_term_offerings(db, term_id), is_enrolled())
    return db.students.join(
        enrollments.select("student_id").distinct(), "student_id", "left_semi"
    )


def last_active_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Return each student's latest term with an active enrollment, to identify former students."""
    db = open_registry(spark, source)
    active = get_enrollments(db, get_offerings_with_term(db), is_active())
    latest = last_per_key(
        active.select("student_id", *TERM_ORDER), ["student_id"], TERM_ORDER
    )
    return db.existing(latest, "students")


def student_status_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the enrolled, completed and dropped rows for each student with any enrollment."""
    db = open_registry(spark, source)
    counts = db.enrollments.groupBy("student_id").agg(
        count_if(is_enrolled()).alias("enrolled"),
        count_if(is_completed()).alias("completed"),
        count_if(is_dropped()).alias("dropped"),
    )
    return db.existing(counts, "students")


def credit_loads(
    spark: SparkSession, source: Source, term_id: int | None = None
) -> DataFrame:
    """Sum each student's credits in the term for billing; 0 if they have no active enrollments.

    Enrollments are deduplicated so that a student is billed once per offering.
    """
    db = open_registry(spark, source)
    offerings = get_term_offerings(db, term_id).join(db.courses, "course_id")
    credit_totals = (
        repartition_by_student(db, get_enrollments(db, offerings, is_active()))
        .select("student_id", "offering_id", "credits")
        .distinct()
        .groupBy("student_id")
        .agg(F.sum("credits").alias("credits"))
    )
    all_students = db.ids("students").join(credit_totals, "student_id", "left")
    return all_students.withColumn("credits", or_zero("credits"))


def top_credit_earners(
    spark: SparkSession, source: Source, top: int = 100
) -> DataFrame:
    """List the `top` students by credits from distinct passed courses, breaking ties by id."""
    db = open_registry(spark, source)
    credit_totals = (
        get_passed_courses(db)
        .join(db.courses, "course_id")
        .groupBy("student_id")
        .agg(F.sum("credits").alias("credits_earned"))
    )
    ranked = db.existing(credit_totals, "students").orderBy(
        desc("credits_earned"), "student_id"
    )
    return ranked.limit(top)


def instructor_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct students taught by each instructor."""
    db = open_registry(spark, source)
    return (
        get_enrollments(db, db.existing(db.offerings, "instructors"), is_active())
        .groupBy("instructor_id")
        .agg(count_distinct("student_id").alias("students"))
    )
