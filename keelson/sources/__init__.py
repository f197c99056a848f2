"""Reading and writing: raw tables with declared schemas, versioned table sets, keyed
merges into stored tables, stored page files and an external SQL store."""
