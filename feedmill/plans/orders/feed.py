"""Record layout for order lines. Ids are kept as raw strings; refunds are negative amounts."""

from feedmill.functions.parsing import comma_fields, number
from feedmill.sources.records import Field, RecordLayout

ORDERS = RecordLayout(
    "order_lines",
    comma_fields,
    (Field("customer_id", 0), Field("item_id", 1), Field("amount", 2, number)),
)
