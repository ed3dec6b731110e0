"""Writers: result folders, single-file reports and their read-back."""
