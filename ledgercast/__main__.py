from ledgercast.cli import main

main()
