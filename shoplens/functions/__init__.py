"""Column expressions shared by every operator (all JVM-side, no Python UDFs)."""

from shoplens.functions.columns import (
    FUNNEL_STAGES,
    brand_label,
    category_label,
    category_level,
    count_type,
    duration_seconds,
    event_date,
    event_month,
    mean_money,
    mean_of_count,
    percent,
    present_text,
    product_name,
    purchase_revenue,
    session_key,
)
