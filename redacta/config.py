"""Settings shared by the erasure operators."""

from __future__ import annotations

from dataclasses import dataclass

# Status labels written to reports and to the ledger: success, failure and
# in progress, in the wording the downstream status store expects.
SUCCESS = "SUCESSO"
FAILURE = "FALHA"
IN_PROGRESS = "EM PROCESSO"

# The four-letter string that replaces an erased value.
SENTINEL = "null"

# Identifying string columns that erasure overwrites with the sentinel.
MASKED_STRING_COLUMNS = (
    "ssn", "rg", "name", "fancy_name", "contact_name", "gender",
    "address", "number", "complement",
)

# Integer columns the optional integer mask sets to 0.
MASKED_INTEGER_COLUMNS = ("inscricao_municipal", "zip_code", "ibge_code")

# Column order of the client table.
CLIENT_COLUMNS = (
    "token_id", "ssn", "rg", "name", "fancy_name", "contact_name", "gender",
    "birthday", "inscricao_municipal", "address", "number", "complement",
    "zip_code", "ibge_code", "updated_at",
)


@dataclass(frozen=True)
class ErasureConfig:
    """Column names, mask rules and labels of one erasure deployment.

    ``key`` identifies a record, ``subject`` is the identifier requests name,
    ``request_id`` the opaque request id carried into the report.  Columns in
    ``string_columns`` get ``sentinel``; when ``mask_integers`` is set the
    columns in ``integer_columns`` get 0.  Verification passes when every
    column in ``verify_columns`` reads back NULL or the sentinel.

    ``buckets`` is the number of storage partitions of a client table written
    by this library; an erasure batch rewrites only the partitions it touches.
    Tables established from existing data get ``ceil(bytes /
    target_bucket_bytes)`` buckets; smaller tables get up to 16 of
    ``least_bucket_bytes``, so that several tasks rewrite them.  Every table
    records its bucket count beside its data.  ``broadcast_bytes`` bounds the stored size of a persisted
    side that may be broadcast.
    """

    key: str = "token_id"
    subject: str = "ssn"
    request_id: str = "Hash"
    string_columns: tuple[str, ...] = MASKED_STRING_COLUMNS
    integer_columns: tuple[str, ...] = MASKED_INTEGER_COLUMNS
    mask_integers: bool = False
    sentinel: str = SENTINEL
    verify_columns: tuple[str, ...] = ("ssn",)
    success: str = SUCCESS
    failure: str = FAILURE
    in_progress: str = IN_PROGRESS
    bucket_column: str = "token_bucket"
    buckets: int = 64
    target_bucket_bytes: int = 64 << 20
    least_bucket_bytes: int = 8 << 20
    broadcast_bytes: int = 64 << 20


DEFAULT_CONFIG = ErasureConfig()
