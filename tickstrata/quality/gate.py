"""The scheduled mart refresh: build the models, test them, check the summary row count, and alert on failure."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from tickstrata.layers.gold import Gold
from tickstrata.layers.marts import HOURLY, SUMMARY, Marts
from tickstrata.quality.data_tests import (
    SUBSCRIPTIONS_MODEL,
    run_tests,
    flag_invalid_trades,
)
from tickstrata.session import run_concurrently

log = logging.getLogger(__name__)

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"
BUILD = "run_models"
TEST = "test_models"
COUNT = "check_mart_row_count"
NOTIFY = "notify_failure"

AlertCallback = Callable[[str, str], None]


class StepResult(NamedTuple):
    step: str
    status: str
    observed: int | None


@dataclass(frozen=True)
class GateReport:
    """Results of the four refresh steps and of every data test."""

    steps: list[StepResult]
    tests: list[Row]

    @property
    def passed(self) -> bool:
        return all(step.status != FAILED for step in self.steps)

    def log(self) -> None:
        for test in self.tests:
            log.info(
                "%s on %s.%s: %d failures",
                test.test,
                test.model,
                test.column_name,
                test.failures,
            )
        for step in self.steps:
            log.info("%s: %s (%s)", *step)


def log_alert(step: str, reason: str) -> None:
    log.error("mart run failed in step %s: %s", step, reason)


@contextmanager
def _alert_on_failure(step: str, alert: AlertCallback) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        alert(step, str(error))
        raise


def refresh_marts(
    silver: DataFrame,
    subscriptions: DataFrame,
    gold: Gold,
    marts: Marts,
    alert: AlertCallback = log_alert,
    min_rows: int = 1,
) -> GateReport:
    """Build and validate the marts, calling ``alert(step, reason)`` if a step fails.

    In step order, ``observed`` counts hourly mart rows, invalid trades, summary mart rows and failed steps.
    Data quality failures are returned in the report. Exceptions trigger an alert and are re-raised.
    """

    def complete_step(step: str, observed: int, failure_reason: str) -> StepResult:
        if failure_reason:
            alert(step, failure_reason)
        return StepResult(step, FAILED if failure_reason else SUCCESS, observed)

    with _alert_on_failure(BUILD, alert):
        models = marts.build(silver, gold) | {SUBSCRIPTIONS_MODEL: subscriptions}
        build_step = StepResult(BUILD, SUCCESS, models[HOURLY].count())

    with _alert_on_failure(TEST, alert):
        invalid_trades = flag_invalid_trades(silver, subscriptions).filter("offends")
        tests, invalid_count = run_concurrently(
            silver.sparkSession, run_tests(models).collect, invalid_trades.count
        )
    failures = [
        f"{t.test} on {t.model}.{t.column_name} ({t.failures})"
        for t in tests
        if not t.passed
    ]
    test_step = complete_step(TEST, invalid_count, ", ".join(failures))

    count_step = StepResult(COUNT, SKIPPED, None)
    if test_step.status == SUCCESS:
        with _alert_on_failure(COUNT, alert):
            row_count = models[SUMMARY].count()
        count_step = complete_step(
            COUNT,
            row_count,
            f"{SUMMARY} has {row_count} rows" if row_count < min_rows else "",
        )

    failed_count = [test_step.status, count_step.status].count(FAILED)
    return GateReport(
        [
            build_step,
            test_step,
            count_step,
            StepResult(NOTIFY, SUCCESS if failed_count else SKIPPED, failed_count),
        ],
        tests,
    )
