"""Reference SQL shared by the query modules' oracle statements.

Each query module states, next to its code, what the query returns as a SQL
statement over the tables registered as views under their names.  Tests run
those statements in DuckDB and compare the rows with the Spark result.  This
module holds the common table expressions they share: request parsing and
the current ledger row per request id.
"""

# Deliveries with ``valid`` (body is a JSON object) and the ``ssn`` and
# ``Hash`` read from their case-sensitive keys.
PARSED_DELIVERIES_CTE = """
parsed AS (
  SELECT m.*,
         coalesce(CASE WHEN json_valid(m.body) THEN json_type(m.body) = 'OBJECT' END, false) AS valid
  FROM request_messages m
),
deliveries AS (
  SELECT receipt_handle, message_id, batch_no, sent_at, received_at, receive_count, body, valid,
         CASE WHEN valid THEN json_extract_string(body, '$.ssn') END AS ssn,
         CASE WHEN valid THEN json_extract_string(body, '$.Hash') END AS Hash
  FROM parsed
),
valid_requests AS (SELECT * FROM deliveries WHERE valid)
"""

# The current status per request id: latest written_at, then greater
# batch_no, then failure over success over in progress.
CURRENT_LEDGER_CTE = """
ranked_log AS (
  SELECT DISTINCT hash, status, batch_no, written_at,
         CASE status WHEN 'FALHA' THEN 3 WHEN 'SUCESSO' THEN 2 WHEN 'EM PROCESSO' THEN 1 ELSE 0 END AS srank
  FROM status_log
),
current_ledger AS (
  SELECT hash, status, batch_no, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY hash ORDER BY written_at DESC, batch_no DESC, srank DESC) AS rn
    FROM ranked_log) WHERE rn = 1
)
"""


def masked_projection(hit: str, mask_integers: bool = False) -> str:
    """Client-table columns with the identifying ones masked where ``hit`` holds."""
    strings = {"ssn", "rg", "name", "fancy_name", "contact_name", "gender", "address", "number", "complement"}
    integers = {"inscricao_municipal", "zip_code", "ibge_code"}
    cols = ["token_id", "ssn", "rg", "name", "fancy_name", "contact_name", "gender", "birthday",
            "inscricao_municipal", "address", "number", "complement", "zip_code", "ibge_code", "updated_at"]
    out = []
    for c in cols:
        if c in strings:
            out.append(f"CASE WHEN {hit} THEN 'null' ELSE {c} END AS {c}")
        elif mask_integers and c in integers:
            out.append(f"CASE WHEN {hit} THEN 0 ELSE {c} END AS {c}")
        else:
            out.append(c)
    return ", ".join(out)


# Pending deliveries of the drain, and every (request, record) pair that
# matches when its batch runs: a record's identifier reads "null" from the
# batch after the first pending batch that names it.
DRAIN_PAIRS_CTE = """
pend AS (SELECT * FROM valid_requests v
         WHERE NOT EXISTS (SELECT 1 FROM request_acks a WHERE a.receipt_handle = v.receipt_handle)),
first_batch AS (SELECT ssn, min(batch_no) AS fb FROM pend WHERE ssn IS NOT NULL GROUP BY ssn),
rec AS (SELECT r.token_id, r.ssn, f.fb AS masked_in FROM pii_records r LEFT JOIN first_batch f ON f.ssn = r.ssn),
pairs AS (SELECT p.Hash, p.batch_no, r.token_id FROM pend p JOIN rec r
          ON p.ssn = CASE WHEN r.masked_in < p.batch_no THEN 'null' ELSE r.ssn END)
"""
