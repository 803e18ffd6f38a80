"""DataFrame-to-DataFrame operators: decoding, checks, lookups, reports and scans."""
