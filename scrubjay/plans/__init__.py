"""Account jobs: quality reports, cleaning, lookups and the whole ETL job."""
