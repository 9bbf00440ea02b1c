"""End-to-end load, from CSV exports or an imported table to published views.

A load interrupted at any point can be rerun on the same location without cleanup.
"""

from collections.abc import Sequence

from stayscope.operators.csv_import import SNAKE_CASE_HEADERS
from stayscope.plans import staging
from stayscope.plans.refresh import (
    LoadCounts,
    LoadRejectedError,
    StepListener,
    log_step,
    refresh_star,
    require_valid_rows,
)
from stayscope.plans.views import publish_views
from stayscope.sources.warehouse import IMPORTED, REJECTED_LINES, STAGING, Warehouse


def load_exports(
    warehouse: Warehouse,
    folder: str,
    *,
    header_names: Sequence[str] = SNAKE_CASE_HEADERS,
    restage: bool = False,
    strict: bool = False,
    after_step: StepListener = log_step,
) -> LoadCounts:
    """Import the CSV files under ``folder``, then run ``load_imported``.

    Staging is loaded once, so a rerun doesn't read the files again. With ``restage``, the files
    are treated as a new extract that replaces the staged one. With ``strict``, a rejected line or
    an invalid row aborts the load before staging or the star schema is modified.
    """
    if restage or staging.needs_staging(warehouse):
        staging.import_exports(warehouse, folder, header_names)
        after_step("import")
        if strict and (rejected_count := warehouse.read(REJECTED_LINES).count()):
            raise LoadRejectedError(rejected_count, ["CSV layout, types and lengths"])
    return load_imported(
        warehouse, restage=restage, strict=strict, after_step=after_step
    )


def load_imported(
    warehouse: Warehouse,
    *,
    restage: bool = False,
    strict: bool = False,
    after_step: StepListener = log_step,
) -> LoadCounts:
    """Stage the imported table, audit it, rebuild the star schema and publish all views.

    Previously staged rows are reused unless ``restage`` is set. With ``strict``, an invalid row
    aborts the load without modifying any table.
    """
    if strict:
        use_imported = (restage or staging.needs_staging(warehouse)) and warehouse.has(
            IMPORTED
        )
        require_valid_rows(warehouse.read(IMPORTED if use_imported else STAGING))
    if restage:
        warehouse.replace(STAGING, warehouse.read(IMPORTED))
    else:
        staging.load_staging_once(warehouse)
    after_step("staging")
    staging.audit_staging(warehouse)
    after_step("audits")
    counts = refresh_star(warehouse, warehouse.read(STAGING), after_step)
    after_step("star")
    publish_views(warehouse)
    after_step("views")
    return counts
