"""Writers: warehouse tables, document indexes and text folders."""
