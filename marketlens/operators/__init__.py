"""DataFrame operators over listing data: cleaning, reports, profiling and audits."""
