"""Column functions: pure Spark expressions, evaluated inside whole-stage codegen."""

from retailflow.functions.parsing import (
    is_blank,
    is_csv_name,
    parse_sale_date,
    parse_sale_id,
    parse_unit_price,
    parse_quantity,
)
from retailflow.functions.money import line_amount, month_bucket, to_eur, month_index

__all__ = [
    "is_blank", "is_csv_name", "parse_sale_date", "parse_sale_id", "parse_unit_price",
    "parse_quantity", "line_amount", "month_bucket", "to_eur", "month_index",
]
