"""Column expressions used across the library; all run inside the JVM."""

from redacta.functions.masking import (
    erasure_status, mask_integer, mask_string, normalize_status, status_rank,
)
from redacta.functions.requests import REQUEST_SCHEMA, is_json_object, parse_body

__all__ = [
    "mask_string", "mask_integer", "erasure_status", "normalize_status",
    "status_rank", "REQUEST_SCHEMA", "parse_body", "is_json_object",
]
