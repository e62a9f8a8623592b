"""Tables: databases, creation, appends, partition overwrite, relocation, drops and the audit log."""
