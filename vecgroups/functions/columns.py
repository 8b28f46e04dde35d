"""Name generation for temporary columns."""

import uuid


def unique_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"working_{uuid.uuid4().hex}"
