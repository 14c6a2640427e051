"""Reports that apply routing, SLA and pricing rules to orders and shipments."""

from pyspark.sql import DataFrame, SparkSession

from laneledger.operators import billing, lanes, orders
from laneledger.plans.dataset import Dataset


def assign_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order a shipment ID and the lane from its warehouse to its destination region."""
    data = Dataset(spark, data_dir)
    return orders.assign_lanes(data.orders, data.read("lanes"))


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each order's fulfilment outcome and cost across its shipments."""
    data = Dataset(spark, data_dir)
    return orders.assess_order_fulfilment(data.orders, data.shipments)


def misrouted_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments whose lane does not match their order, with their penalties."""
    data = Dataset(spark, data_dir)
    return lanes.find_misrouted_shipments(
        data.shipments, data.orders, data.read("lanes")
    )


def sla_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each delivery against its carrier's current SLA."""
    data = Dataset(spark, data_dir)
    return billing.sla_assessment(data.shipments, data.orders, data.read("carriers"))


def late_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the expected and billed late penalty for each shipment."""
    return billing.late_penalties(Dataset(spark, data_dir).shipments)


def shipment_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shipment's list price and billed surcharge."""
    data = Dataset(spark, data_dir)
    return billing.shipment_rating(
        data.shipments, data.read("carriers"), data.read("lanes")
    )


def carrier_invoice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each carrier's monthly charges and delivery promises against point-in-time terms."""
    data = Dataset(spark, data_dir)
    return billing.carrier_invoice_audit(
        data.shipments, data.orders, data.read("lanes"), data.read("carrier_revisions")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample for manual review, stratified by carrier and on-time status."""
    return billing.audit_sample(Dataset(spark, data_dir).shipments)
