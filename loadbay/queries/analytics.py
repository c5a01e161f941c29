"""Standard analytics queries for sales, departments, products and customers."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.datasets import ORDER_ITEMS, ORDERS, PRODUCTS
from loadbay.reports import customers, departments, products, sales
from loadbay.sources.extracts import read_current


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, buyer count and revenue per booking date."""
    return sales.daily_revenue(read_current(spark, data_dir, ORDERS))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing seven-day, month-to-date and same-day-last-week revenue per day."""
    return sales.revenue_trend(read_current(spark, data_dir, ORDERS))


def orders_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per weekday and hour."""
    return sales.orders_by_weekday_hour(read_current(spark, data_dir, ORDERS))


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentiles of order value per day."""
    return sales.order_value_percentiles(read_current(spark, data_dir, ORDERS))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of orders by number of line items."""
    return sales.basket_sizes(
        read_current(spark, data_dir, ORDERS),
        read_current(spark, data_dir, ORDER_ITEMS),
    )


def department_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items, orders and buyers per department and day, with subtotals and a grand total."""
    return departments.sales_rollup(
        read_current(spark, data_dir, ORDER_ITEMS),
        read_current(spark, data_dir, PRODUCTS),
    )


def department_revenue_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate order revenue to departments by their share of each order's line items."""
    return departments.revenue_allocation(
        read_current(spark, data_dir, ORDERS),
        read_current(spark, data_dir, ORDER_ITEMS),
        read_current(spark, data_dir, PRODUCTS),
    )


def top_products_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each department."""
    return departments.top_products(
        read_current(spark, data_dir, ORDER_ITEMS),
        read_current(spark, data_dir, PRODUCTS),
    )


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily and trailing seven-day buyer counts per department."""
    return departments.active_buyers(
        read_current(spark, data_dir, ORDER_ITEMS),
        read_current(spark, data_dir, PRODUCTS),
    )


def product_reorder_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's reorder rate and typical add-to-cart position."""
    return products.reorder_rates(read_current(spark, data_dir, ORDER_ITEMS))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that make up a large share of all line items, with approximate counts."""
    return products.best_sellers(read_current(spark, data_dir, ORDER_ITEMS))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought together in five or more orders, with confidence and lift."""
    return products.pair_affinity(read_current(spark, data_dir, ORDER_ITEMS))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sets of products bought together in ten or more orders."""
    return products.bundles(read_current(spark, data_dir, ORDER_ITEMS))


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of products connected by strong co-purchase links."""
    return products.copurchase_groups(read_current(spark, data_dir, ORDER_ITEMS))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency, spend and favourite department."""
    return customers.customer_summary(
        read_current(spark, data_dir, ORDERS),
        read_current(spark, data_dir, ORDER_ITEMS),
        read_current(spark, data_dir, PRODUCTS),
    )


def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders in sequence, with the days between consecutive orders."""
    return customers.order_gaps(read_current(spark, data_dir, ORDERS))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly customer retention, with cohorts defined by first-order week."""
    return customers.cohort_retention(read_current(spark, data_dir, ORDERS))
