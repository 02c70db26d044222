"""Reading the email tables with declared schemas."""

from inboxlens.sources.tables import (
    EmailTables,
    MissingColumnsError,
    conform,
    read_email_tables,
    read_jdbc_table,
    read_sends,
    read_table,
    register_views,
    table_path,
    write_typed_tables,
)

__all__ = [
    "EmailTables",
    "MissingColumnsError",
    "conform",
    "read_email_tables",
    "read_jdbc_table",
    "read_sends",
    "read_table",
    "register_views",
    "table_path",
    "write_typed_tables",
]
