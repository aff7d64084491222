"""Load plans: when each table is written, how late-arriving data is merged, and how an interrupted run resumes."""
