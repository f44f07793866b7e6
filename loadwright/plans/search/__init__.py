"""Jobs that turn tables into search documents."""
