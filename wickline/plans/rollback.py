"""Rollback of a daily run by republishing the table generations it replaced."""

from wickline.plans import change_log
from wickline.plans.refresh import report_on
from wickline.plans.runs import Run
from wickline.plans.store import Store


class RollbackConflictError(RuntimeError):
    """Raised when a table was rebuilt by a later run, which must be rolled back first."""


def rollback_run_id(run_id: str) -> str:
    """Return the ID used to record a run's rollback. It cannot collide with a regular run ID."""
    return f"{run_id}~undo"


def roll_back(store: Store, run_id: str, *, partly: bool = False) -> None:
    """Restore every table published by a run to its state before that run.

    Nothing is recomputed, and ingested data stays in raw, so the next run publishes all of it. Gold
    updates made since the run are also reverted. Each catalog name switches atomically, gold first.
    Calling this again, after an interruption or at any later time, performs only the remaining
    steps. An unfinished run cannot be resumed after rollback. If the run's changes were logged,
    the rollback is logged too.

    If any of the run's tables has since been rebuilt, ``RollbackConflictError`` is raised and
    nothing changes. With ``partly``, those tables are skipped instead. A later incremental run
    counts as a rebuild.
    """
    spark = store.spark
    run = Run(store, run_id)
    rollback_id = rollback_run_id(run_id)
    published = [
        (table, table.made_by(spark, run_id)) for table in store.published_tables()
    ]
    published = [(table, generation) for table, generation in published if generation]
    restore_targets = {}
    for table, generation in published:
        if not table.made_by(spark, rollback_id):
            current = table.current(spark)
            if (current.build, current.caught_up) == (
                generation.build,
                generation.caught_up,
            ):
                restore_targets[table.name] = table.generation(
                    spark, generation.number - 1
                )
                restore_targets[table.name].require_files(spark)
            elif not partly:
                raise RollbackConflictError(
                    f"{table.name} was rebuilt since, by {current.run_id!r}"
                )

    run.abandon()
    for table, _ in published:
        if table.name in restore_targets:
            table.bring_back(spark, restore_targets[table.name], rollback_id)
        else:
            table.point_name(spark)
    finished_stages = run.finished_stages()
    if "report" in finished_stages:
        report_on(store, published[0][0])
    if "change_log" in finished_stages:
        change_log.log_run(store, rollback_id)
