"""DataFrame -> DataFrame operators: validation, indicators, calendar, reports, correlation."""
