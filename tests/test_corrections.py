"""Reports updated by signed changes against the reports over all corrected orders."""

from __future__ import annotations

import pytest

from orderwash.plans import audits, corrections, jobs, reports
from orderwash.plans.cleaning import CLEAN_COLUMNS
from tests.compare import normalise


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_updated_reports_equal_new_ones(spark, data_root, name):
    inputs = jobs.Inputs(spark, f"{data_root}/{name}")
    clean = inputs.clean.cache()
    last = audits.last_valid_copies(inputs.orders, inputs.versions).cache()
    corrected = last.select(*CLEAN_COLUMNS).unionByName(clean.where("order_id is null")).cache()
    totals = corrections.apply_changes(corrections.report_totals(clean, inputs.products, 2025),
                                       corrections.report_totals(corrections.signed_changes(clean, last), inputs.products, 2025))
    updated = corrections.reports_from_totals(totals, inputs.latest)

    def direct(orders):
        return {"revenue_by_country": reports.revenue_by_country(orders), "top_customers": reports.top_customers(orders, inputs.latest),
                "revenue_by_category": reports.revenue_by_category(orders, inputs.products),
                "aov_by_signup_year": reports.aov_by_signup_year(orders, inputs.latest), "monthly_revenue": reports.monthly_revenue(orders),
                "best_category_per_country": reports.best_category_per_country(orders, inputs.products)}

    for report, frame in direct(corrected).items():
        assert [tuple(r) for r in updated[report].collect()] == [tuple(r) for r in frame.collect()], report
    found = normalise(jobs.correct_published_reports(spark, inputs.folder).collect())
    assert found and found == normalise(corrections.changed_figures(direct(clean), direct(corrected)).collect())


def test_resent_orders_change_nothing(spark, small_folder):
    clean = jobs.clean_orders(spark, small_folder).where("order_id is not null")
    assert corrections.signed_changes(clean, clean).isEmpty()
