"""Column expressions shared by the operators."""

from devicelens.functions.text import class_column_name, concat_key, to_category

__all__ = ["class_column_name", "concat_key", "to_category"]
