"""Reference SQL (DuckDB dialect) stating what each deterministic job returns.

Each file reads the tables as views named after them (shop_orders, ...).
Text equality under the shop collation is written as
lower(strip_accents(rtrim(x, ' '))); exact six-place means use integer
arithmetic rounded half away from zero.
"""

from __future__ import annotations

from importlib import resources


# Jobs that return the audit's rows of one rule.
RULES = {"check_primary_key": "primary_key", "check_unique": "unique", "check_not_null": "not_null",
         "check_predicate": "check", "check_domain": "domain", "check_foreign_key": "foreign_key"}

# Jobs whose SQL applies that of other jobs.
STEPS = {"apply_shop_changes": ("upsert_user_cities", "apply_delete_requests", "load_order_intake")}


def reference_sql(name: str) -> str:
    if name in RULES:
        audit = reference_sql("audit_integrity").strip().rstrip(";")
        return f"SELECT * FROM ({audit}) WHERE rule = '{RULES[name]}'"
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    for step in STEPS.get(name, ()):
        text = text.replace(f"{{{step}}}", reference_sql(step).strip().rstrip(";"))
    return text


def available() -> list[str]:
    return sorted([*RULES, *(p.name[:-4] for p in resources.files(__package__).iterdir()
                             if p.name.endswith(".sql"))])
