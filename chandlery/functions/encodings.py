"""Standard Base64 encoding and decoding. Malformed input decodes to null, so a bad message cannot fail a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chandlery.functions import ColumnOrName, as_column

_BASE64_PATTERN = r"\A[A-Za-z0-9+/]*+={0,2}\z"


def to_base64(raw: ColumnOrName) -> Column:
    """Encode bytes or a UTF-8 string as padded standard Base64 without line breaks."""
    return F.replace(F.base64(as_column(raw).cast("binary")), F.lit("\r\n"), F.lit(""))


def text_from_base64(encoded: ColumnOrName) -> Column:
    """Decode padded standard Base64 to a string, returning null for invalid Base64 or UTF-8."""
    encoded = as_column(encoded)
    is_valid_base64 = (F.length(encoded) % 4 == 0) & encoded.rlike(_BASE64_PATTERN)
    return F.when(
        is_valid_base64,
        F.try_validate_utf8(F.try_to_binary(encoded, F.lit("base64")).cast("string")),
    )
