{{export_differences}}
