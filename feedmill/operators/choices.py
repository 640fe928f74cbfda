"""Resolve mixed-type columns to a fixed schema without losing values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, VariantType

from feedmill.functions.quoting import quote_name
from feedmill.operators.null_fields import count_non_null

CHOICE_FIELDS = ["as_long", "as_double", "as_string", "as_boolean", "as_json"]


def is_choice(data_type: DataType) -> bool:
    """Return whether `data_type` is a choice struct, which has one field per value type."""
    return isinstance(data_type, StructType) and data_type.names == CHOICE_FIELDS


def variant_as_choice(value: Column) -> Column:
    """Convert a variant to a choice struct with only the field for its type populated."""
    value_type = F.schema_of_variant(value)
    is_fractional = value_type.isin("DOUBLE", "FLOAT") | value_type.startswith(
        "DECIMAL"
    )
    is_other = ~is_fractional & ~value_type.isin("BIGINT", "STRING", "BOOLEAN")
    choice = F.struct(
        F.when(value_type == "BIGINT", value.cast("bigint")).alias("as_long"),
        F.when(is_fractional, value.cast("double")).alias("as_double"),
        F.when(value_type == "STRING", value.cast("string")).alias("as_string"),
        F.when(value_type == "BOOLEAN", value.cast("boolean")).alias("as_boolean"),
        F.when(is_other, F.to_json(value)).alias("as_json"),
    )
    return F.when(value_type != "VOID", choice)


def resolve_choices(df: DataFrame) -> DataFrame:
    """Resolve variant and choice columns, keeping a choice struct only where types are mixed.

    A column with a single value type becomes a plain column of that type. Type detection takes
    one pass over these columns; a DataFrame without any is returned unchanged.
    """
    variant_cols = [f.name for f in df.schema if isinstance(f.dataType, VariantType)]
    df = df.withColumns(
        {name: variant_as_choice(F.col(quote_name(name))) for name in variant_cols}
    )
    choice_cols = [f.name for f in df.schema if is_choice(f.dataType)]
    if not choice_cols:
        return df

    _, non_null_counts = count_non_null(
        df, [(name, field) for name in choice_cols for field in CHOICE_FIELDS]
    )
    resolved_cols = {}
    for name in choice_cols:
        fields = [field for field in CHOICE_FIELDS if non_null_counts[name, field]] or [
            "as_string"
        ]
        if len(fields) == 1:
            resolved_cols[name] = F.col(quote_name(name, fields[0]))
    return df.withColumns(resolved_cols)
