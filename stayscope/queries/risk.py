"""Rule-based attrition risk scoring and analysis for current employees."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators import reports, risk
from stayscope.sources.inputs import InputTables


def risk_score_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current employee's five-factor score, risk bucket and scoring inputs."""
    return risk.assign_risk_buckets(InputTables(spark, data_dir).star)


def risk_bucketing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only each current employee's score and bucket, for users without pay data access."""
    scored_df = risk_score_segment(spark, data_dir)
    return scored_df.select(
        "snapshot_id", "employee_number", "risk_score", "risk_bucket"
    )


def risk_score_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current employee's four-factor score and company-wide rank."""
    return risk.rank_employees_by_risk(InputTables(spark, data_dir).star)


def risk_segments_current_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount and mean score, income and tenure by risk bucket."""
    return reports.RISK_SEGMENTS.run(*InputTables(spark, data_dir).star)


def top_high_risk_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action list: the top 25 employees by four-factor score, then by lowest pay."""
    return reports.ACTION_LIST.run(*InputTables(spark, data_dir).star)


def top_risk_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 highest-risk employees per department, with the reasons for each score."""
    return risk.action_lists_by_department(InputTables(spark, data_dir).star)


def risk_by_department_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount per risk bucket and high-risk payroll, by department and role."""
    return risk.risk_by_job(InputTables(spark, data_dir).star)


def high_risk_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each high-risk employee's pay with that of peers in the same role and level."""
    return risk.high_risk_pay_gaps(InputTables(spark, data_dir).star)


def risk_flag_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check demographic parity of the High label by gender, marital status and age group."""
    return risk.flag_parity(InputTables(spark, data_dir).star)


def risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the warehouse's risk scores against actual attrition in the newer extract."""
    tables = InputTables(spark, data_dir)
    return risk.backtest_scores(tables.star, tables.extract)


def risk_bucket_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current employees' risk bucket transitions from the warehouse to the newer extract."""
    tables = InputTables(spark, data_dir)
    return risk.bucket_migration(tables.star, tables.extract)


def retention_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees who would leave the High bucket, by department and intervention scenario."""
    return risk.simulate_interventions(InputTables(spark, data_dir).star)
