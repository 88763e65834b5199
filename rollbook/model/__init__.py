"""The registry's data model: table schemas, integrity rules and academic policy."""
