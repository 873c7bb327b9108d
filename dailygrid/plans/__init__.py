"""Jobs composed from the operators: the report, publishing, intake, profiles and checks."""
