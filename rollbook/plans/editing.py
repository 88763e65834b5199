"""The single write path through which jobs publish edits to stored tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from rollbook.model.rules import RULES
from rollbook.model.tables import STORED_TABLES
from rollbook.operators.constraints import refuse_new_violations, filter_relevant_rows
from rollbook.operators.frames import conform_to_schema
from rollbook.operators.skew import join_aggregates
from rollbook.sources.registry import Source, open_registry
from rollbook.sources.releases import Release, Tables, latest_release
from rollbook.sources.scratch import discard

_GUARDED = "guarded"


def guard_edits(spark: SparkSession, folder: str) -> None:
    """Mark `folder` as guarded, rejecting any later `Edit` that introduces a rule violation."""
    latest_release(spark, folder).publish(notes={_GUARDED: True})


class Edit:
    """An edit to the tables of `db`, to be published to an output folder.

    If the output folder is also the source, appends write only the new rows and the tables keep
    their logs. Otherwise the output tables are reinitialized from the source and lose their logs.
    """

    def __init__(
        self, spark: SparkSession, source: Source, output_dir: str | None
    ) -> None:
        self.db = open_registry(spark, source)
        self._output = latest_release(spark, output_dir)
        self.in_place = {
            t for t in STORED_TABLES if self.db.is_current_in(self._output, t)
        }

    def resume(self, log: str) -> "Edit":
        """If the output contains `log`, resume from the output's version of the tables it covers."""
        if log in self._output:
            table_names = self._output.subjects(log)
            self.db = self.db.with_tables(
                **{name: self._output[name] for name in table_names}
            )
            self.in_place.update(table_names)
        return self

    def log(self, name: str) -> DataFrame | None:
        """Return the named log of earlier edits, if it exists and covers the tables being edited."""
        if name in self._output and self.in_place.issuperset(
            self._output.subjects(name)
        ):
            return self._output[name]
        return None

    def unlogged(self, df: DataFrame, key: str, *logs: str) -> DataFrame:
        """Return the rows whose `key` does not appear in any of `logs`."""
        for log_df in map(self.log, logs):
            if log_df is not None:
                df = join_aggregates(
                    df, log_df.select(key).distinct(), key, "left_anti"
                )
        return df

    def publish(
        self,
        rewrite: Tables | None = None,
        append: Tables | None = None,
        logs: Tables | None = None,
        reports: Tables | None = None,
        check: bool = False,
    ) -> Release:
        """Publish all changes in one commit, conforming stored tables to their declared schemas.

        Args:
            rewrite: Replacement versions of stored tables. Retained rows must keep their ids.
            append: New rows for stored tables.
            logs: Rows to append to auxiliary tables that persist until an edited table is reloaded.
            reports: Auxiliary tables that describe only this edit.
            check: Whether to validate the rules even if the folder isn't guarded.

        Raises:
            IntegrityError: If validation finds a new rule violation. Nothing is published.
        """
        rewrite, append, logs, reports = (
            dict(t or {}) for t in (rewrite, append, logs, reports)
        )
        edited_tables = {*rewrite, *append}
        source_copies = {
            name: self.db[name] for name in append if name not in self.in_place
        }
        draft = self._output.draft(
            _conform_tables(source_copies | rewrite) | reports,
            _conform_tables(append) | logs,
            continued=self.in_place,
            logs=dict.fromkeys(logs | reports, edited_tables),
        )
        if check or draft.notes.get(_GUARDED):
            self._check(draft, edited_tables, only_appends=not rewrite)
        return draft.commit()

    def _check(
        self, draft: Release, edited_tables: Collection[str], only_appends: bool
    ) -> None:
        rules = [
            rule
            for rule in RULES
            if rule.table in edited_tables or rule.parent in edited_tables
        ]
        if not rules:
            return
        rule_tables = {
            name for rule in rules for name in (rule.table, rule.parent) if name
        }
        before = {name: self.db[name] for name in sorted(rule_tables)}
        if not only_appends:
            refuse_new_violations(
                before, before | {name: draft[name] for name in edited_tables}, rules
            )
            return
        appended_rows = {
            name: draft.read(name, draft.paths(name)[-1:])
            for name in sorted(edited_tables)
        }
        relevant_rows = filter_relevant_rows(before, appended_rows, rules)
        try:
            before = _conform_tables(relevant_rows)
            after = {
                name: before[name].unionByName(df) for name, df in appended_rows.items()
            }
            refuse_new_violations(before, before | after, rules)
        finally:
            discard(*relevant_rows.values())


def _conform_tables(tables: Tables) -> dict[str, DataFrame]:
    return {
        name: conform_to_schema(df, STORED_TABLES[name]) for name, df in tables.items()
    }
