"""Writers: table overwrite, audit append, CSV export, message encoding."""
