"""Survey sampling jobs: quotas, stratified draws and wave contact files."""
