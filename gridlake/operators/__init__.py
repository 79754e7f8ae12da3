"""DataFrame-to-DataFrame operators: cleansing, gold tables, gates and reports."""
