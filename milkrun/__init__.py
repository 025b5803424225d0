"""milkrun: a Spark warehouse and KPI scorecard for dairy-logistics performance data.

Workbook cells become typed warehouse tables (platforms, carriers, targets,
routing results, deliveries) through insert-if-absent, upsert and date-range
replacement loads with full validation, and an annual scorecard sets the
delivery and routing KPIs against their targets. Everything runs as Spark
DataFrame jobs.
"""

__version__ = "0.1.0"
