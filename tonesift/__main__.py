from tonesift.cli import main

main()
