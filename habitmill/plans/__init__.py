"""Jobs that keep stored feature tables up to date: daily runs, backfills and corrections."""
